"""Analysis chains: each text field type's ordered tokenizer and filters, index or query side."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardex.functions.scalars import lower_simple
from shardex.operators import analysis as A
from shardex.operators.stemming import stem_tokens

KEYS = ["id"]
MAX_WORDS = 100_000


@dataclass
class Lists:
    """Caller tables the chains read: word lists (``list_name, word, mapped``) and synonym rules."""

    word_lists: DataFrame
    synonym_rules: DataFrame

    _few: dict[str, list[str]] = field(default_factory=dict)

    def words(self, name: str) -> DataFrame:
        return self.word_lists.filter(F.col("list_name") == name).select("word")

    def few(self, name: str) -> list[str]:
        """A list's words in lower case, for conditions inside an expression; word lists are small configuration."""
        if name not in self._few:
            rows = self.words(name).select(F.lower("word").alias("word")).distinct().limit(MAX_WORDS + 1).collect()
            if len(rows) > MAX_WORDS:
                raise ValueError(f"word list {name!r} has more than {MAX_WORDS} words")
            self._few[name] = sorted(r["word"] for r in rows)
        return self._few[name]


def _lower(tokens: DataFrame, lang: str = "en") -> DataFrame:
    return A.fold_case(tokens, lang)


def joined_terms(values: DataFrame, lists: Lists, keys: list[str] = KEYS) -> DataFrame:
    """Words under which all spellings of a compound agree, with the ``spelling`` of the token that gave them.

    Synonyms are replaced by their group's first word, stop words dropped, word parts joined and
    plurals removed, so ``Wi-Fi``, ``WiFi`` and ``wifi`` are one term.
    """
    tokens = A.tokenize_whitespace(values, keys).withColumn("spelling", F.col("term"))
    tokens = A.expand_synonyms(tokens, lists.synonym_rules, keys, expand=False, carry=("spelling",))
    tokens = A.remove_stopwords(tokens, lists.words("stop_en"))
    return stem_tokens(_lower(A.place_parts(tokens, A.joined_parts(F.col("term")), keys)), "plural", protected=lists.few("protected"))


def spelling_variants(values: DataFrame, lists: Lists, key: str = "id") -> DataFrame:
    """Per joined term: how many documents hold it (``n_docs``) and the distinct ``spellings`` of the tokens that give it."""
    terms = joined_terms(values, lists, [key])
    return terms.groupBy("term").agg(F.count_distinct(key).alias("n_docs"), F.array_sort(F.collect_set("spelling")).alias("spellings"))


def _other_language(values: DataFrame, lang: str, lists: Lists, keys: list[str]) -> DataFrame:
    """Words of a language without a stemmer here: articles, case, letter forms, stop words and listed stems.

    The lists are named for the language: ``articles_it``, ``stop_it``; ``hyphenations_ga`` holds the
    prefixes that Irish sets before a hyphen, ``stem_override_nl`` Dutch words with their stems.
    """
    if lang == "fa":  # the zero-width non-joiner parts words
        values = values.withColumn("value", F.translate("value", "\u200c", " "))
    tokens = A.tokenize_standard(values, keys)
    if lang in ("it", "ca", "ga"):
        tokens = A.strip_elision(tokens, lists.words(f"articles_{lang}"))
    if lang == "ga":
        tokens = A.remove_stopwords(tokens, lists.words("hyphenations_ga"))
    tokens = _lower(tokens, lang)
    if lang in ("fa", "hi"):
        tokens = A.normalize_letters(tokens, lang)
    tokens = A.remove_stopwords(tokens, lists.words(f"stop_{lang}"))
    if lang == "ar":
        return A.normalize_letters(tokens, lang)
    return A.map_listed(tokens, lists.word_lists.filter(F.col("list_name") == "stem_override_nl")) if lang == "nl" else tokens


def analyze(values: DataFrame, field_type: str, lists: Lists, side: str = "index", keys: list[str] = KEYS) -> DataFrame:
    """Tokens of one field type's values: ``keys, field, value_idx, pos, term``."""
    t = field_type
    query = side == "query"
    if t in ("string", "strings", "random"):
        return A.tokenize_keyword(values, keys)
    if t == "lowercase":
        return _lower(A.tokenize_keyword(values, keys))
    if t == "text_ws":
        return A.tokenize_whitespace(values, keys)
    if t == "text_email_url":
        return A.extract_emails_urls(values, keys).drop("kind")
    if t == "descendent_path":
        return A.tokenize_keyword(values, keys) if query else A.expand_paths(values, keys)
    if t == "ancestor_path":
        return A.expand_paths(values, keys) if query else A.tokenize_keyword(values, keys)
    if t == "text_shingles":
        if query:
            return _lower(A.tokenize_keyword(values, keys))
        return A.word_shingles(values, keys)
    if t == "text_cjk":
        return A.cjk_bigrams(values.withColumn("value", A.fold_width("value")), keys)
    if t == "text_th":
        return A.remove_stopwords(_lower(A.tokenize_thai(values, keys)), lists.words("stop_th"))
    if t == "text_ngram":
        tokens = A.dedup_tokens(_lower(A.tokenize_whitespace(values, keys)), keys)
        return tokens if query else A.expand_synonyms(A.edge_ngrams(tokens), lists.synonym_rules, keys)
    if t == "text_en_splitting_tight":
        return A.dedup_tokens(joined_terms(values, lists, keys).drop("spelling", "part"), keys)
    if t == "text_en_splitting":
        if query:
            tokens = A.remove_stopwords(A.expand_synonyms(A.tokenize_whitespace(values, keys), lists.synonym_rules, keys), lists.words("stop_en"))
            parts = A.place_parts(tokens, A.word_parts(F.col("term")), keys).drop("part")
        else:
            parts = A.split_word_parts(values, keys, stop=lists.few("stop_en"))
        return stem_tokens(_lower(parts), protected=lists.few("protected"))
    tokens = A.tokenize_standard(values, keys)
    if t in ("text_general", "text_general_rev"):
        if query:
            tokens = A.expand_synonyms(tokens, lists.synonym_rules, keys)
        tokens = _lower(tokens)
        if t == "text_general_rev" and not query:
            rev = tokens.withColumn("term", F.concat(F.lit("\u0001"), F.reverse("term")))
            tokens = tokens.unionByName(rev)
        return tokens
    if t == "text_en":
        if query:
            tokens = A.expand_synonyms(tokens, lists.synonym_rules, keys)
        tokens = A.remove_stopwords(tokens, lists.words("stop_en"))
        tokens = A.strip_possessive(_lower(tokens))
        return stem_tokens(tokens, protected=lists.few("protected"))
    if t == "text_de":
        tokens = A.remove_stopwords(_lower(tokens), lists.words("stop_de"))
        return stem_tokens(A.normalize_german(tokens), "light", "de")
    if t == "text_fr":
        tokens = A.strip_elision(tokens, lists.words("articles_fr"))
        tokens = A.remove_stopwords(_lower(tokens), lists.words("stop_fr"))
        return stem_tokens(tokens, "light", "fr")
    if t == "text_es":
        tokens = A.remove_stopwords(_lower(tokens), lists.words("stop_es"))
        return stem_tokens(tokens, "light", "es")
    if t.startswith("text_"):
        return _other_language(values, t[len("text_"):], lists, keys)
    return _lower(tokens)


def analyze_corpus(corpus: DataFrame, field_types: dict[str, str], lists: Lists, side: str = "index", keys: list[str] = KEYS) -> DataFrame:
    """Run every text field through its type's chain and stack the tokens of all fields."""
    # Fields that share a chain and a shape go through it together, in one pass over the corpus.
    alike: dict[tuple[str, bool], list[str]] = {}
    for field, ftype in field_types.items():
        alike.setdefault((ftype, corpus.schema[field].dataType.typeName() == "array"), []).append(field)
    out = None
    for (ftype, several), fields in alike.items():
        values = A.text_values(corpus, fields, keys)
        toks = analyze(values, ftype, lists, side, keys).select(*keys, "field", "value_idx", "pos", "term")
        if several:
            toks = A.offset_values(toks, keys)
        out = toks if out is None else out.unionByName(toks)
    return out


def lower_terms(tokens: DataFrame) -> DataFrame:
    return tokens.withColumn("term", lower_simple("term"))
