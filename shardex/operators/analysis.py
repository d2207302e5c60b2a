"""Corpus analysis: tokenizers and token filters as DataFrame jobs.

A *values* frame holds ``keys..., field, value_idx, value``; a *tokens* frame holds
``keys..., field, value_idx, pos, term``.  Work that stays inside one value (splitting,
prefixes, shingles, word parts, offsets) is done on arrays with built-in higher-order
functions and exploded once, so it needs no shuffle.  Word lists and synonym rules are
caller tables joined with a size-checked broadcast.  A removed token leaves a hole in ``pos``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shardex.functions.ranking import broadcast_if_small
from shardex.functions.scalars import col_of, lower_simple

# Word tokens: runs of letters, combining marks, digits and underscore, joined by a single
# '.', "'" or '’' to another such run.  Keeps O'Neil's, 3.14 and a.b whole; splits wi-fi.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+(?:[.'’][\p{L}\p{M}\p{N}_]+)*"

# Runs of characters that are not Unicode white space (the ASCII set, NEL and the Z classes).
WHITESPACE_TOKEN_PATTERN = r"[^\s\x{0B}\x{85}\p{Z}]+"

# Ideograph and kana runs, then other word tokens that hold none of them.
_CJK = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\x{30FC}"
CJK_TOKEN_PATTERN = (
    rf"[{_CJK}]+|[[\p{{L}}\p{{M}}\p{{N}}_]&&[^{_CJK}]]+(?:[.'’][[\p{{L}}\p{{M}}\p{{N}}_]&&[^{_CJK}]]+)*"
)
CJK_RUN_PATTERN = rf"^[{_CJK}]+$"

# Web links run from http:// or https:// to the next white space; e-mail addresses are a local
# part of letters, digits and . _ % + - and a dotted domain ending in two or more letters.
URL_OR_EMAIL_PATTERN = r"https?://[^\s\x{0B}\x{85}\p{Z}]+|[\p{L}\p{N}._%+-]+@(?:[\p{L}\p{N}-]+\.)+\p{L}{2,}"
URL_TRAILING_PUNCTUATION = r"[.,);]+$"

# Word parts: letter runs split where a lower-case letter meets an upper-case one, or digit runs.
WORD_PART_PATTERN = r"[[\p{L}\p{M}]&&[^\p{Ll}]]*[\p{Ll}\p{M}]+|[[\p{L}\p{M}]&&[^\p{Ll}]]+|\p{N}+"
POSSESSIVE_PATTERN = r"['’][sS]$"

# Full-width ASCII (U+FF01..U+FF5E) folds to ASCII by a fixed offset.
FULLWIDTH_ASCII = "".join(chr(c) for c in range(0xFF01, 0xFF5F))
PLAIN_ASCII = "".join(chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F))
# Half-width katakana and punctuation (U+FF61..U+FF9F) and their full-width forms, in order.
HALFWIDTH_KATAKANA = "｡｢｣､･ｦｧｨｩｪｫｬｭｮｯｰｱｲｳｴｵｶｷｸｹｺｻｼｽｾｿﾀﾁﾂﾃﾄﾅﾆﾇﾈﾉﾊﾋﾌﾍﾎﾏﾐﾑﾒﾓﾔﾕﾖﾗﾘﾙﾚﾛﾜﾝﾞﾟ"
FULLWIDTH_KATAKANA = "。「」、・ヲァィゥェォャュョッーアイウエオカキクケコサシスセソタチツテトナニヌネノハヒフヘホマミムメモヤユヨラリルレロワン゙゚"

# Greek letters with tonos or dialytika and their bare forms, for Greek lower-casing.
GREEK_ACCENTED = "άέήίόύώΐΰϊϋ"
GREEK_BARE = "αεηιουωιυιυ"

# German letters folded by German normalization (ß is handled separately: it becomes ss).
GERMAN_UMLAUTS = "äöü"
GERMAN_BASE = "aou"

KEYS = ["id"]


# ----------------------------------------------------------------------------- values


def text_values(df: DataFrame, fields: list[str], keys: list[str] = KEYS) -> DataFrame:
    """Values of the given string or string-array columns: ``keys, field, value_idx, value``.

    All fields become one array of structs in a single projection, exploded once.
    """
    parts = []
    for f in fields:
        c = F.col(f"`{f}`")
        if f in df.columns and df.schema[f].dataType.typeName() == "array":
            parts.append(
                F.coalesce(
                    F.transform(F.array_compact(c), lambda x, i: F.struct(F.lit(f).alias("field"), i.alias("value_idx"), x.cast("string").alias("value"))),
                    F.array(),
                )
            )
        else:
            parts.append(
                F.when(c.isNotNull(), F.array(F.struct(F.lit(f).alias("field"), F.lit(0).alias("value_idx"), c.cast("string").alias("value")))).otherwise(F.array())
            )
    return df.select(*keys, F.inline(F.concat(*parts)))


def with_row_key(df: DataFrame, name: str = "_row") -> DataFrame:
    """Give every input row its own key, for jobs over all rows (null or repeated ids included)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def _explode_positions(values: DataFrame, arr: Column, keys: list[str]) -> DataFrame:
    return values.select(*keys, "field", "value_idx", F.posexplode(arr).alias("pos", "term"))


# ----------------------------------------------------------------------------- tokenizers


def std_array(c) -> Column:
    return F.regexp_extract_all(col_of(c), F.lit(TOKEN_PATTERN), 0)


def ws_array(c) -> Column:
    return F.regexp_extract_all(col_of(c), F.lit(WHITESPACE_TOKEN_PATTERN), 0)


def tokenize_standard(values: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Word tokens at word boundaries, original case, positions from 0 within each value."""
    return _explode_positions(values, std_array("value"), keys)


def tokenize_whitespace(values: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Tokens split on white space only; punctuation and case stay."""
    return _explode_positions(values, ws_array("value"), keys)


def tokenize_keyword(values: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """The whole value as one term at position 0 (an empty string is one empty term)."""
    return values.select(*keys, "field", "value_idx", F.lit(0).alias("pos"), F.col("value").alias("term"))


def tokenize_thai(values: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Split unspaced Thai text into words with the JVM's Thai word break rules."""
    return _explode_positions(values, F.flatten(F.sentences("value", F.lit("th"), F.lit("TH"))), keys)


def path_prefixes(c) -> Column:
    """Every leading prefix of a '/'-separated path; a trailing '/' adds no further term."""
    v = col_of(c)
    n = F.length(v)
    cuts = F.filter(F.sequence(F.lit(2), F.greatest(n, F.lit(2))), lambda i: (i <= n) & (F.substring(v, i, 1) == "/"))
    prefixes = F.transform(cuts, lambda i: F.substring(v, F.lit(1), i - 1))
    whole = F.when(~v.endswith("/"), F.array(v)).otherwise(F.array().cast("array<string>"))
    terms = F.concat(prefixes, whole)
    return F.when(v.isNull(), F.array().cast("array<string>")).when(
        (F.size(terms) == 0) & (n > 0), F.array(v)
    ).otherwise(terms)


def expand_paths(values: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Path hierarchy tokens: '/a/b/c' gives '/a', '/a/b', '/a/b/c' at positions 0, 1, 2."""
    return _explode_positions(values, path_prefixes("value"), keys)


def extract_emails_urls(values: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Keep only web links and e-mail addresses, tagged ``url`` or ``email``, in order."""
    found = F.regexp_extract_all("value", F.lit(URL_OR_EMAIL_PATTERN), 0)
    cleaned = F.transform(
        found,
        lambda t: F.when(t.rlike("^https?://"), F.regexp_replace(t, URL_TRAILING_PUNCTUATION, "")).otherwise(t),
    )
    out = _explode_positions(values, cleaned, keys)
    return out.withColumn("kind", F.when(F.col("term").rlike("^https?://"), F.lit("url")).otherwise(F.lit("email")))


def fold_width(c) -> Column:
    """Full-width ASCII to ASCII and half-width katakana to full width; ideographs unchanged."""
    return F.translate(col_of(c), FULLWIDTH_ASCII + HALFWIDTH_KATAKANA, PLAIN_ASCII + FULLWIDTH_KATAKANA)


def cjk_bigram_array(c) -> Column:
    """Ideograph and kana runs as overlapping pairs (a lone character passes); other words lower-cased."""
    toks = F.regexp_extract_all(col_of(c), F.lit(CJK_TOKEN_PATTERN), 0)
    per = F.transform(
        toks,
        lambda t: F.when(
            t.rlike(CJK_RUN_PATTERN),
            F.when(F.length(t) >= 2, F.transform(F.sequence(F.lit(1), F.greatest(F.length(t) - 1, F.lit(1))), lambda i: F.substring(t, i, 2))).otherwise(F.array(t)),
        ).otherwise(F.array(lower_simple(t))),
    )
    return F.flatten(per)


def cjk_bigrams(values: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    return _explode_positions(values, cjk_bigram_array("value"), keys)


# ----------------------------------------------------------------------------- filters


def fold_case(tokens: DataFrame, lang: str = "en", src: str = "term", dst: str = "term") -> DataFrame:
    """Lower-case terms, one code point per code point, with Turkish, Greek and Irish rules."""
    t = F.col(src)
    if lang == "tr":
        folded = F.lower(F.translate(t, "Iİ", "ıi"))
    elif lang == "el":
        folded = F.translate(lower_simple(t), GREEK_ACCENTED + "ς", GREEK_BARE + "σ")
    elif lang == "ga":
        folded = lower_simple(F.regexp_replace(t, r"^([nt])([AEIOUÁÉÍÓÚ])", "$1-$2"))
    else:
        folded = lower_simple(t)
    return tokens.withColumn(dst, folded)


def remove_stopwords(tokens: DataFrame, words: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Drop listed words wherever they occur; the positions of the rest are kept (holes remain)."""
    w = F.lower(F.col("word")) if ignore_case else F.col("word")
    stop = broadcast_if_small(words.select(w.alias("_stop")).distinct())
    t = F.lower(F.col("term")) if ignore_case else F.col("term")
    return tokens.join(stop, t == F.col("_stop"), "left_anti")


def strip_possessive(tokens: DataFrame) -> DataFrame:
    """Remove a final 's or ’s (either case of s)."""
    return tokens.withColumn("term", F.regexp_replace("term", POSSESSIVE_PATTERN, ""))


def strip_elision(tokens: DataFrame, articles: DataFrame) -> DataFrame:
    """Remove a listed article (ignoring case) and its apostrophe from the start of a term."""
    arts = broadcast_if_small(articles.select(F.lower("word").alias("_article")).distinct())
    prefix = F.lower(F.regexp_extract("term", r"^([^'’]+)['’]", 1))
    joined = tokens.withColumn("_prefix", prefix).join(arts, F.col("_prefix") == F.col("_article"), "left")
    return joined.withColumn(
        "term",
        F.when(F.col("_article").isNotNull(), F.regexp_replace("term", r"^[^'’]+['’]", "")).otherwise(F.col("term")),
    ).drop("_prefix", "_article")


def normalize_german(tokens: DataFrame) -> DataFrame:
    """German spelling variants: ß to ss, ä ö ü to a o u (ae, oe, ue stay)."""
    return tokens.withColumn("term", F.translate(F.regexp_replace("term", "ß", "ss"), GERMAN_UMLAUTS, GERMAN_BASE))


# Letters written in several ways, each line with its plain forms below it; letters beyond those are dropped.
ARABIC_VARIANTS = "آأإىة" + "ـ" + "\u064b\u064c\u064d\u064e\u064f\u0650\u0651\u0652"
ARABIC_PLAIN = "ااايه"
PERSIAN_VARIANTS = "یےکۀہ" + "\u0654"
PERSIAN_PLAIN = "ييكهه"
# Devanagari independent vowels and vowel signs (long or open to plain), letters with a dot, and the
# nasal sign; the dot itself, the sign for a missing vowel and joiners are dropped.
HINDI_VARIANTS = "ऍऎऐऑऒऔआईऊॠॡ" + "\u0945\u0946\u0948\u0949\u094a\u094c\u0940\u0942\u0944\u0963" + "\u0929\u0931\u0934\u0958\u0959\u095a\u095b\u095c\u095d\u095e\u095f" + "\u0901" + "\u093c\u094d\u200c\u200d"
HINDI_PLAIN = "एएएओओओअइउऋऌ" + "\u0947\u0947\u0947\u094b\u094b\u094b\u093f\u0941\u0943\u0962" + "नरळकखगजडढफय" + "\u0902"


def normalize_letters(tokens: DataFrame, lang: str) -> DataFrame:
    """Write Arabic, Persian (``fa``) and Hindi words with one form of each letter; empty terms are dropped."""
    term = F.col("term")
    if lang == "hi":
        # A vowel put together from the letter A and a sign, then N without a vowel, which is the nasal sign.
        term = F.regexp_replace(term, "अ[\u093e]", "आ")
        term = F.regexp_replace(F.regexp_replace(term, "[अआ][\u0949\u094b\u094c]", "ओ"), "न\u094d", "\u0902")
        term = F.translate(term, HINDI_VARIANTS, HINDI_PLAIN)
    else:
        term = F.translate(term, ARABIC_VARIANTS, ARABIC_PLAIN)
        term = F.translate(term, PERSIAN_VARIANTS, PERSIAN_PLAIN) if lang == "fa" else term
    return tokens.withColumn("term", term).filter(F.col("term") != "")


def map_listed(tokens: DataFrame, mapped: DataFrame) -> DataFrame:
    """Replace terms listed as ``word`` by their ``mapped`` form; of several forms the first in order counts."""
    table = broadcast_if_small(mapped.groupBy(F.col("word").alias("_word")).agg(F.min("mapped").alias("_mapped")))
    found = tokens.join(table, F.col("term") == F.col("_word"), "left")
    return found.withColumn("term", F.coalesce("_mapped", "term")).drop("_word", "_mapped")


def clean_tokens(tokens: DataFrame, pattern: str = "[^a-z]", replacement: str = "", min_len: int = 2, max_len: int = 18) -> DataFrame:
    """Rewrite terms by a pattern, trim them and keep those within a length range."""
    t = F.trim(F.regexp_replace("term", pattern, replacement))
    return tokens.withColumn("term", t).filter(F.length("term").between(min_len, max_len))


def edge_ngrams(tokens: DataFrame, min_len: int = 1, max_len: int = 100) -> DataFrame:
    """Each term's leading prefixes of ``min_len``..``max_len`` code points, at the term's position."""
    n = F.length("term")
    lengths = F.when(n >= min_len, F.sequence(F.lit(min_len), F.least(n, F.lit(max_len)))).otherwise(F.array().cast("array<int>"))
    return tokens.withColumn("_len", F.explode(lengths)).withColumn("term", F.substring("term", F.lit(1), F.col("_len"))).drop("_len")


def dedup_tokens(tokens: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    """Drop a term repeated at the same position; repeats at other positions stay."""
    return tokens.dropDuplicates([*keys, "field", "value_idx", "pos", "term"])


# ----------------------------------------------------------------------------- synonyms


def synonym_table(rules: DataFrame, expand: bool = True) -> DataFrame:
    """Expansion table ``match, out_idx, words, extra`` from ``group`` and ``oneway`` rules.

    Only single-word entries can match.  A group member gives every member (or the first one
    when ``expand`` is false); a one-way term gives its targets.  ``extra`` is how many
    positions a match adds after itself (a two-word output adds one).
    """
    terms = F.array_compact("terms")

    def is_single(x: Column) -> Column:
        return ~F.trim(x).contains(" ")

    outputs = (
        F.when(F.col("kind") == "group", terms if expand else F.slice(terms, 1, 1))
        .otherwise(F.array_compact("targets"))
    )
    pairs = rules.select(
        F.explode(F.filter(terms, is_single)).alias("match"), outputs.alias("outs")
    ).select(F.lower(F.trim("match")).alias("match"), F.explode("outs").alias("out"))
    pairs = pairs.select("match", F.lower(F.trim("out")).alias("out")).distinct()
    words = F.filter(F.split("out", r"\s+"), lambda w: w != "")
    table = pairs.select("match", "out", words.alias("words"))
    w = Window.partitionBy("match").orderBy("out")
    return table.select(
        "match",
        (F.row_number().over(w) - 1).alias("out_idx"),
        "words",
        (F.max(F.size("words")).over(Window.partitionBy("match")) - 1).alias("extra"),
    )


def expand_synonyms(
    tokens: DataFrame, rules: DataFrame, keys: list[str] = KEYS, expand: bool = True, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Add or substitute synonyms, case-insensitively, keeping positions consistent for phrases.

    Tokens that stay themselves keep their case; added words are lower case.
    A two-word output puts its second word at the next position and moves every later token of
    the value one further.  The shift is a running sum over each value's tokens; when the
    tokens are already hash-partitioned by the document key (as after deduplication), the
    window needs no further shuffle.  ``carry`` names further columns to keep with each token.
    """
    table = broadcast_if_small(synonym_table(rules, expand))
    joined = tokens.withColumn("_lc", F.lower("term")).join(table, F.col("_lc") == F.col("match"), "left")
    first_of_token = F.coalesce(F.col("out_idx"), F.lit(0)) == 0
    grow = F.when(first_of_token, F.coalesce(F.col("extra"), F.lit(0))).otherwise(F.lit(0))
    w = Window.partitionBy(*keys, "field", "value_idx").orderBy("pos").rangeBetween(Window.unboundedPreceding, -1)
    shifted = joined.withColumn("_shift", F.coalesce(F.sum(grow).over(w), F.lit(0)))
    itself = F.array_join("words", " ") == F.col("_lc")
    words = F.when(F.col("words").isNull() | itself, F.array("term")).otherwise(F.col("words"))
    return shifted.select(
        *keys, "field", "value_idx", *carry, (F.col("pos") + F.col("_shift")).alias("_base"), F.posexplode(words).alias("_k", "term")
    ).select(*keys, "field", "value_idx", *carry, (F.col("_base") + F.col("_k")).cast("int").alias("pos"), "term")


# ----------------------------------------------------------------------------- word parts


def word_parts(word: Column) -> Column:
    """Letter runs (split where a lower-case letter meets an upper-case one) and digit runs, without a possessive ending."""
    return F.regexp_extract_all(F.regexp_replace(word, POSSESSIVE_PATTERN, ""), F.lit(WORD_PART_PATTERN), 0)


def joined_parts(word: Column) -> Column:
    """Unbroken runs of letter parts as one term each, and of digit parts: ``Wi-Fis`` gives ``WiFis``, ``ab-12-34`` ``ab`` and ``1234``."""
    bare = F.regexp_replace(F.regexp_replace(word, POSSESSIVE_PATTERN, ""), r"[^\p{L}\p{M}\p{N}]+", "")
    return F.regexp_extract_all(bare, F.lit(r"[\p{L}\p{M}]+|\p{N}+"), 0)


def place_parts(tokens: DataFrame, parts: Column, keys: list[str] = KEYS) -> DataFrame:
    """Replace each token by its ``parts``, numbered in ``part``, each at a position of its own.

    Later tokens of the value move by as many positions as the widest token at an earlier position
    takes beyond one (a token without parts takes none).  A null part leaves a hole.
    """
    value = [*keys, "field", "value_idx"]
    here = Window.partitionBy(*value, "pos")
    sized = tokens.withColumn("_parts", parts)
    spans = sized.withColumn("_more", F.when(F.row_number().over(here.orderBy("term")) == 1, F.max(F.size("_parts")).over(here) - 1))
    earlier = Window.partitionBy(*value).orderBy("pos").rangeBetween(Window.unboundedPreceding, -1)
    moved = spans.withColumn("pos", F.col("pos") + F.coalesce(F.sum("_more").over(earlier), F.lit(0))).drop("term", "_more")
    out = moved.select(*[c for c in moved.columns if c != "_parts"], F.posexplode("_parts").alias("part", "term"))
    return out.withColumn("pos", (F.col("pos") + F.col("part")).cast("int")).filter(F.col("term").isNotNull())


def word_part_entries(c, catenate: bool = True, stop: list[str] | None = None) -> Column:
    """Per value, an array of ``struct(term, adv)``: parts advance the position, joined forms don't.

    With ``catenate`` a token of two or more letter parts also gets their concatenation, placed
    right after its first letter part so that it shares that part's position.  A token listed in
    ``stop`` (lower case) becomes a null that takes a position.
    """
    toks = ws_array(c)

    def entries(t: Column) -> Column:
        if not stop:
            return part_entries(t)
        hole = F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(1).alias("adv")))
        return F.when(F.lower(t).isin(*stop), hole).otherwise(part_entries(t))

    def part_entries(t: Column) -> Column:
        parts = word_parts(t)
        is_letter = F.transform(parts, lambda p: ~p.rlike(r"^\p{N}+$"))
        plain = F.transform(parts, lambda p: F.struct(p.alias("term"), F.lit(1).alias("adv")))
        if not catenate:
            return plain
        letters = F.filter(parts, lambda p: ~p.rlike(r"^\p{N}+$"))
        first = F.array_position(is_letter, True).cast("int")
        joined = F.array(F.struct(F.array_join(letters, "").alias("term"), F.lit(0).alias("adv")))
        return F.when(
            F.size(letters) >= 2,
            F.concat(F.slice(plain, 1, first), joined, F.slice(plain, first + 1, F.size(plain))),
        ).otherwise(plain)

    return F.flatten(F.transform(toks, entries))


def split_word_parts(values: DataFrame, keys: list[str] = KEYS, catenate: bool = True, stop: list[str] | None = None) -> DataFrame:
    """Split white-space tokens at punctuation, case changes and letter-digit changes.

    Each part takes its own position and later tokens shift; the joined form of two or more
    letter parts shares the first part's position.  Tokens listed in ``stop`` leave a hole.
    """
    e = values.select(*keys, "field", "value_idx", word_part_entries("value", catenate, stop).alias("_e"))
    e = e.withColumn(
        "_joined_at",
        F.filter(F.transform("_e", lambda x, i: F.when(x["adv"] == 0, i)), lambda i: i.isNotNull()),
    )
    ex = e.select(*keys, "field", "value_idx", "_joined_at", F.posexplode("_e").alias("_i", "_x"))
    before = F.size(F.filter("_joined_at", lambda j: j < F.col("_i")))
    pos = F.col("_i") - before - F.when(F.col("_x.adv") == 0, F.lit(1)).otherwise(F.lit(0))
    out = ex.select(*keys, "field", "value_idx", pos.cast("int").alias("pos"), F.col("_x.term").alias("term"))
    return out.filter(F.col("term").isNotNull()) if stop else out


# ----------------------------------------------------------------------------- shingles, offsets


def shingle_words(c, min_len: int = 2, max_len: int = 18) -> Column:
    """Standard words kept for shingles, lower-cased; a word filtered out becomes a null (a hole)."""
    return F.transform(
        std_array(c),
        lambda t: F.when(F.length(t).between(min_len, max_len) & lower_simple(t).rlike("[a-z]"), lower_simple(t)),
    )


def shingle_runs(kept: Column, n: int = 3) -> Column:
    """Runs of ``n`` consecutive non-null words of ``kept``; no run spans a hole.

    ``kept`` should be a column reference: the lambda reads it once per start, so an inline
    expression would be evaluated again for every start.
    """
    size = F.size(kept)
    starts = F.when(size >= n, F.sequence(F.lit(0), size - n)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        starts,
        lambda i: F.when(
            F.forall(F.sequence(F.lit(0), F.lit(n - 1)), lambda k: F.get(kept, i + k).isNotNull()),
            F.array_join(F.slice(kept, i + 1, n), " "),
        ),
    )


def offset_values(tokens: DataFrame, keys: list[str] = KEYS, gap: int = 100) -> DataFrame:
    """Move the tokens of a field's later values behind those of the earlier ones, ``gap`` positions apart.

    No phrase can then span two values, and the field's distinct positions count all of them.
    """
    value = Window.partitionBy(*keys, "field", "value_idx")
    spans = tokens.withColumn("_span", F.when(F.row_number().over(value.orderBy("pos")) == 1, F.max("pos").over(value) + 1 + gap))
    earlier = Window.partitionBy(*keys, "field").orderBy("value_idx").rangeBetween(Window.unboundedPreceding, -1)
    moved = F.col("pos") + F.coalesce(F.sum("_span").over(earlier), F.lit(0))
    return spans.withColumn("pos", moved.cast("int")).drop("_span")


def word_shingles(values: DataFrame, keys: list[str] = KEYS, n: int = 3) -> DataFrame:
    """Runs of ``n`` words as single terms at the first word's position."""
    kept = values.withColumn("_kept", shingle_words("value"))
    out = _explode_positions(kept, shingle_runs(F.col("_kept"), n), keys)
    return out.filter(F.col("term").isNotNull())


def offset_positions(df: DataFrame, column: str, keys: list[str] = KEYS, gap: int = 100, field: str | None = None) -> DataFrame:
    """Tokenize each item of a multi-valued text column, offsetting later items by a gap.

    Item k starts after the last position of item k-1 plus one plus ``gap``; an item without
    tokens adds ``gap`` only.  Offsets are a prefix sum over the value's items, in-array.  The
    token arrays and offsets are projected as columns first, so the per-token lambda only
    reads them.
    """
    items = F.coalesce(F.array_compact(F.col(f"`{column}`")), F.array().cast("array<string>"))
    toks = df.select(*keys, F.transform(items, lambda x: std_array(x)).alias("_toks"))
    spans = F.transform("_toks", lambda a: F.size(a) + F.lit(gap))
    toks = toks.withColumn(
        "_offsets", F.aggregate(spans, F.array(F.lit(0)), lambda acc, s: F.concat(acc, F.array(F.element_at(acc, -1) + s)))
    )
    offsets = F.col("_offsets")
    entries = F.flatten(
        F.transform(
            "_toks",
            lambda a, k: F.transform(
                a,
                lambda t, j: F.struct(k.alias("value_idx"), (F.element_at(offsets, k + 1) + j).alias("pos"), t.alias("term")),
            ),
        )
    )
    return toks.select(*keys, F.lit(field or column).alias("field"), F.inline(entries))
