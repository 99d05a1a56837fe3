"""Subword encoding and decoding with a SentencePiece vocabulary.

Texts repeat their words, and words share their beginnings. The distinct words
of many texts are sorted, which is a depth-first walk through the trie of their
letters, and one forward table follows the walk: for each prefix it holds the
last piece of the prefix's segmentation. A word takes over the table of the
word before it as far as their letters agree.

For a merge-based (BPE) vocabulary the forward rule is exact: a row of pieces is
what merging gives just when merging each two neighbours alone leaves them
apart, so every prefix has one last piece.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxwise.llm.blocks import byte_blocks, documents, free_name

SPACE = "▁"
#: Letters, or other signs, with the spaces before them. No piece reaches over such a border.
WORDS = re.compile(rf"{SPACE}*(?:[^\W\d_¹²³]+|(?:(?!{SPACE})[\W\d_¹²³])+)|{SPACE}+")
#: Words and piece pairs that a worker keeps; older ones are worked out again.
REMEMBERED = 250_000


class Vocabulary:
    """Pieces of a model file, with encoding of words and decoding of ids."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.texts = [model.id_to_piece(i) for i in ids]
        self.bytes = {i: int(self.texts[i][3:5], 16) for i in ids if model.is_byte(i)}
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        self.scores = {self.texts[i]: model.get_score(i) for i in ids if i not in self.bytes and i not in special}
        self.packed = {self.texts[i]: np.int32(i).tobytes() for i in ids if i not in special}
        if len(self.bytes) != 256 or not all(map(WORDS.fullmatch, self.scores)):
            raise ValueError(f"{model_file} is no merge vocabulary with byte pieces and without pieces over word borders")
        self.words: dict[str, bytes] = {}  # ids of known words, four bytes each
        self.apart: dict[tuple[str, str], bool] = {}
        merges = {t: self._merges(t) for t in self.scores}
        self.merges = {t: m for t, m in merges.items() if m[-1][0] == t}
        self.endings = {t[i:]: t[i:] in self.merges for t in self.merges for i in range(len(t))}
        self.raw = [b"" if i in special else self.texts[i].replace(SPACE, " ").encode() for i in ids]
        for i, byte in self.bytes.items():
            self.raw[i] = bytes([byte])

    def _merges(self, piece: str) -> list[tuple[str, str, float]]:
        """How merging builds a piece: first part, last part and score of the next merge, step by step."""
        parts, steps = list(piece), []
        while True:
            joined = [a + b for a, b in zip(parts, parts[1:], strict=False)]
            score, i = max(((self.scores[p], -i) for i, p in enumerate(joined) if p in self.scores), default=(-np.inf, 0))
            steps.append((parts[0], parts[-1], score))
            if score == -np.inf:
                return steps
            parts[-i : 2 - i] = [joined[-i]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' letters together ends in these two pieces again.

        Both are built side by side, best score first and leftmost on ties. They
        fail to stay apart if a merge across their border comes first at any step.
        """
        lefts, rights, i, j = self.merges[left], self.merges[right], 0, 0
        while True:
            across = self.scores.get(lefts[i][1] + rights[j][0])
            if across is not None and across > lefts[i][2] and across >= rights[j][2]:
                return False
            if lefts[i][2] == rights[j][2] == -np.inf:
                return True
            if lefts[i][2] >= rights[j][2]:
                i += 1
            else:
                j += 1

    def learn(self, words: set[str]) -> None:
        """Encode the words that are not known yet, sharing the work of common beginnings."""
        if len(self.words) + len(words) > REMEMBERED:
            self.words.clear()
        if len(self.apart) > REMEMBERED:
            self.apart.clear()
        merges, endings, apart = self.merges, self.endings, self.apart
        before, last = "", [""]  # last[i]: the last piece of the first i letters
        for word in sorted(w for w in words if w not in self.words):
            shared = len(os.path.commonprefix((before, word)))
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                fitting, start = [], end - 1
                while start >= 0 and (whole := endings.get(piece := word[start:end])) is not None:
                    if whole:
                        fitting.append(piece)
                    start -= 1
                for piece in reversed(fitting):
                    pair = last[end - len(piece)], piece
                    if (known := apart.get(pair)) is None:
                        known = apart[pair] = pair[0] not in merges or self._stay_apart(*pair)
                    if known:
                        break
                else:
                    piece = word[end - 1]
                last.append(piece)  # a letter without a piece of its own stands alone
            self.words[word], before = self._ids(last), word

    def _ids(self, last: list[str]) -> bytes:
        pieces, end = [], len(last) - 1
        while end:
            pieces.append(last[end])
            end -= len(last[end])
        return b"".join([self.packed.get(p) or self._byte_pieces(p) for p in reversed(pieces)])

    def _byte_pieces(self, letter: str) -> bytes:
        return b"".join(self.packed[f"<0x{byte:02X}>"] for byte in letter.encode())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text."""
        split = [WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        self.learn(set(chain.from_iterable(split)))
        return [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace").removeprefix(" ")


@lru_cache(maxsize=1)
def vocabulary(model_file: str) -> Vocabulary:
    """The vocabulary of a model file, loaded once for each Python process."""
    return Vocabulary(model_file)


def encode_texts(known: Vocabulary, texts: pa.Array) -> pa.Array:
    """Lists of piece ids; an empty list for a null or empty text."""
    ids = [np.zeros(0, np.int32)]
    for start, end, _, _ in byte_blocks(texts):
        ids += known.encode(texts.slice(start, end - start).fill_null("").to_pylist())
    return pa.ListArray.from_arrays(np.cumsum([len(x) for x in ids], dtype=np.int32), np.concatenate(ids))


def decode_ids(known: Vocabulary, ids: pa.Array) -> pa.Array:
    """The text of each list of piece ids; an empty text for null or an empty list."""
    lists = (x.values.to_numpy(zero_copy_only=False) if x.is_valid else np.zeros(0, np.int32) for x in ids)
    return pa.array(map(known.decode, lists), pa.string())


def decoded(model_file: str) -> Callable[[Column], Column]:
    """A column function: the text of piece ids.

    Bytes that are no UTF-8 become U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield decode_ids(vocabulary(model_file), batch)

    return decode


def encoded(model_file: str) -> Callable[[Column], Column]:
    """A column function: struct of a text's ``piece_ids`` and the text ``decoded`` from them.

    The ids are those that the sentencepiece library gives, without begin and
    end marks. Both come from one pass, so an executor core holds one vocabulary.
    A text that holds U+2581 itself comes back with spaces there; every other
    text comes back as it was, null as an empty one. Every executor must have
    the model file.
    """

    @F.arrow_udf("struct<piece_ids:array<int>,decoded:string>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = encode_texts(vocabulary(model_file), batch)
            yield pa.StructArray.from_arrays([ids, decode_ids(vocabulary(model_file), ids)], ["piece_ids", "decoded"])

    return encode


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """The documents with ``piece_ids``, ``n_pieces`` and ``decoded``, the text that the ids give again.

    Columns of these names are replaced.
    """
    docs = docs.drop("piece_ids", "n_pieces", "decoded")
    pieces = free_name(docs, "pieces")
    found = docs.withColumn(pieces, encoded(model_file)("text"))
    ids = F.col(pieces)["piece_ids"]
    return found.select(*docs.columns, ids.alias("piece_ids"), F.size(ids).alias("n_pieces"), F.col(pieces)["decoded"].alias("decoded"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document and the text that they decode to."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = documents(spark, folder).select("doc_id", "text")
    return encode_documents(docs, model_file).drop("text")
