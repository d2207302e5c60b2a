"""Byte-pair encoding of whole tables of texts, and decoding, with shared word beginnings encoded once.

The encoding of a word's beginning is known from its last token alone: what stands before that token
is the encoding of a shorter beginning.  So each task puts the distinct words of a batch into a trie and
walks it depth-first, finding one last token for every beginning on the way; words that begin alike
share that work.  A token is the last one exactly when merging leaves the boundary between it and the
token before it alone, which :meth:`Merges.part` decides from the two tokens only.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NEVER = 1 << 60
ROWS_AT_ONCE = 256
# Words of up to this many characters are remembered between batches, at most so many of them.
REMEMBERED_LENGTH, REMEMBERED_WORDS = 48, 700_000


class Merges:
    """The merge rules of a byte-pair encoding, by the two tokens that each rule joins."""

    def __init__(self, vocab: dict[str, int], rules: Iterable, suffix: str = ""):
        self.suffix = suffix
        self.rank: dict[tuple[int, int], int] = {}
        self.made = dict.fromkeys(vocab.values(), -1)
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, rule in enumerate(rules):
            left, right = rule.split(" ") if isinstance(rule, str) else rule
            token = vocab[left + right]
            pair = vocab[left], vocab[right]
            if token in self.parts or max(self.made[t] for t in pair) >= rank:
                raise ValueError("every token must come from one merge rule, later than those of its parts")
            self.rank[pair], self.made[token], self.parts[token] = rank, rank, pair
        self.size = {t: len(word.removesuffix(suffix)) if suffix else len(word) for word, t in vocab.items()}
        self.longest = max(self.size.values())
        # Tokens that end a word, without the mark for that, and all others; without such a mark any token can do both.
        self.closing = {w.removesuffix(suffix): t for w, t in vocab.items() if w.endswith(suffix)} if suffix else vocab
        self.inner = {w: t for w, t in vocab.items() if not w.endswith(suffix)} if suffix else vocab
        self.part = functools.lru_cache(1 << 18)(self.part)
        self.whole = functools.lru_cache(None)(self.whole)

    def part(self, left: int, right: int) -> bool:
        """Whether merging the symbols of two neighbouring tokens gives these two tokens again.

        Going back in time from the whole tokens, the pieces beside the boundary get shorter.  The
        boundary falls if some rule joins two such pieces before either is merged away from it.  Of
        equal pairs the left one goes first.
        """
        left_gone = right_gone = NEVER
        while True:
            rank = self.rank.get((left, right), NEVER)
            if rank < left_gone and rank <= right_gone and rank != NEVER:
                return False
            if self.made[left] > self.made[right]:
                left_gone = self.made[left]
                left = self.parts[left][1]
            elif self.made[right] >= 0:
                right_gone = self.made[right]
                right = self.parts[right][0]
            else:
                return True

    def whole(self, token: int) -> bool:
        """Whether merging the symbols of a token gives that token again."""
        if self.made[token] < 0:
            return True
        left, right = self.parts[token]
        if not (self.whole(left) and self.whole(right)):
            return False
        # Without the token's own rule, the boundary between its two parts must stay.
        rule = self.rank.pop((left, right))
        try:
            return self.part.__wrapped__(left, right)
        finally:
            self.rank[left, right] = rule

    def last_token(self, word: str, end: int, before: list[int], tokens: dict[str, int]) -> int:
        """The last token of ``word[:end]``; ``before`` holds those of all shorter beginnings.

        There is only one, so the likeliest are tried first: those that start where the last token of
        the beginning before this one does, or later.
        """
        get, part = tokens.get, self.part
        likely = end - 1 - self.size[before[end - 1]] if end > 1 else 0
        for start in itertools.chain(range(likely, end), range(likely - 1, max(-1, end - 1 - self.longest), -1)):
            token = get(word[start:end])
            if token is not None and (part(before[start], token) if start else self.whole(token)):
                return token
        raise ValueError(f"no token for {word[end - 1:end]!r}")

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Token ids of every distinct word.

        Sorted words are the leaves of their trie from left to right, so the trie needs no nodes:
        ``path`` holds the last tokens from the root to the current place, and the next word keeps
        as much of it as it shares.
        """
        path, previous, ordered = [-1], "", sorted(set(words))
        size, get, part, last_token, inner, suffix = self.size, self.inner.get, self.part, self.last_token, self.inner, self.suffix
        for word in ordered:
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del path[shared + 1 :]
            for end in range(len(path), len(word) + (not suffix)):
                # Most often the next character is a token of its own.
                token = get(word[end - 1])
                if end == 1 or token is None or not part(path[-1], token):
                    token = last_token(word, end, path, inner)
                path.append(token)
            at, ids = len(word), []
            while at:
                token = last_token(word, at, path, self.closing) if suffix and not ids else path[at]
                ids.append(token)
                at -= size[token]
            ids.reverse()
            yield word, ids
            previous = word[:-1] if suffix else word


class TrieEncoder:
    """Encodes texts by a tokenizer definition of the ``tokenizers`` library (its JSON text).

    The library cleans and splits the text; merging is done here.  Texts are cut where a single space
    stands between two words, which no token crosses, and such pieces are remembered.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        model, added = spec["model"], spec["added_tokens"]
        if model["type"] != "BPE" or any(a["lstrip"] or a["rstrip"] or a["single_word"] or a["normalized"] or " " in a["content"] for a in added):
            raise ValueError("needs a byte-pair encoding whose added tokens stand for themselves")
        self.merges = Merges(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        library = Tokenizer.from_str(definition)
        self.clean = library.normalizer.normalize_str if library.normalizer else str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.drops_space = not library.encode("\n ", add_special_tokens=False).ids
        # Whether words of plain letters only change case, so that they need not pass through the library.
        self.lowers = [w for w, _ in self.split(self.clean("Ab,"))] == ["ab", ","]
        self.added = {a["content"]: a["id"] for a in added}
        self.is_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else re.compile("(?!)")
        self.known: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        """Parts of a text that can be encoded one by one."""
        return text.replace("\n", " ").split(" ") if self.drops_space else re.split(r"(?<=\S)(?= \S)", text)

    def words(self, piece: str) -> list[str]:
        """The words that the library makes of a piece; added tokens stay as they are."""
        if self.lowers and piece.isascii():
            letters, mark = (piece[:-1], piece[-1:]) if piece[-1:] in (".", ",") else (piece, "")
            if letters.isalpha():
                return [letters.lower(), mark] if mark else [letters.lower()]
        words = []
        for part in self.is_added.split(piece):
            words += [part] if part in self.added else [word for word, _ in self.split(self.clean(part))]
        return words

    def learn(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Ids, as 32-bit numbers, of pieces not seen before."""
        split = {piece: self.words(piece) for piece in pieces}
        distinct = set(itertools.chain.from_iterable(split.values())).difference(self.added)
        ids = {word: array("i", found).tobytes() for word, found in self.merges.encode_words(distinct)}
        ids |= {word: array("i", [i]).tobytes() for word, i in self.added.items()}
        return {piece: ids[words[0]] if len(words) == 1 else b"".join([ids[w] for w in words]) for piece, words in split.items()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian 32-bit numbers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        cut = [self.pieces(t) for t in texts]
        new = self.learn(set().union(*cut).difference(self.known))
        self.known.update(new)
        ids = [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
        for piece in new:
            if len(piece) > REMEMBERED_LENGTH:
                del self.known[piece]
        return ids


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> TrieEncoder:
    """One encoder for all tasks that a worker process runs."""
    return TrieEncoder(definition)


def encode_texts(docs: DataFrame, tokenizer: str, keys: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """The keys of every row and ``ids``, the token ids of its whole text, without special tokens around it.

    ``tokenizer`` is the JSON definition itself.  A null or empty text has no ids; repeated rows stay
    rows of their own; other columns are neither read nor returned.
    """
    rows = docs.select(*keys, F.coalesce(F.col(text), F.lit("")).alias("_text"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("ids", T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                ids = encode(batch.column(len(keys)).to_pylist())
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*keys, "ids"])

    return rows.mapInArrow(run, schema)


def decode_ids(encoded: DataFrame, tokenizer: str, keys: tuple[str, ...] = ("doc_id",), ids: str = "ids") -> DataFrame:
    """The keys of every row and ``decoded``, the text that its ids stand for, special tokens included.

    Follows the definition: byte-level tokens become bytes again (broken characters are replaced); where
    the definition names no decoder, the tokens are joined by spaces as they are.  Missing ids give an
    empty text.
    """
    spec = json.loads(tokenizer)
    kind = (spec["decoder"] or {"type": None})["type"]
    if kind not in (None, "ByteLevel"):
        raise ValueError(f"no decoding for {kind}")
    rows = encoded.select(*keys, F.coalesce(F.col(ids), F.array().cast("array<int>")).alias("_ids"))
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = spec["model"]["vocab"] | {a["content"]: a["id"] for a in spec["added_tokens"]}
        by_id = dict(zip(names.values(), names, strict=True))
        words = [by_id.get(i, "") for i in range(max(by_id) + 1)]
        if kind:
            special = {a["id"] for a in spec["added_tokens"]}
            words = [w.encode() if i in special else token_bytes(w) for i, w in enumerate(words)]
        tokens = pa.array(words, pa.binary() if kind else pa.string())
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(at, ROWS_AT_ONCE)
                lists = batch.column(len(keys))
                offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
                spelled = pa.LargeListArray.from_arrays(pa.array(offsets, pa.int64()), tokens.take(lists.flatten()))
                joined = pc.binary_join(spelled, b"" if kind else " ")
                if kind:
                    joined = pa.array([b.as_py().decode("utf-8", "replace") for b in joined], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], joined], [*keys, "decoded"])

    return rows.mapInArrow(run, schema)


@functools.lru_cache(maxsize=1)
def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, all other bytes for characters from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_bytes(token: str) -> bytes:
    """The bytes that a byte-level token stands for."""
    letters = byte_letters()
    return bytes(letters[c] for c in token)
