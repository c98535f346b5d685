"""SentencePiece vocabulary loading and lookup tables for encoding and decoding."""

import functools
import os
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from salesvane.llm.batches import (
    EncodedWords,
    from_byte_buffers,
    to_byte_buffers,
    running_total,
    encode_words_from_offsets,
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# In a unigram model, an out-of-vocabulary character costs the maximum piece cost plus this penalty.
UNKNOWN_PENALTY = 10

# A path through a word is a list of *steps*, each bit-packed into one integer. The high bits hold
# the merge rank, or a rank above all merges for a final token. The middle bits hold the start
# position. The low bits hold the token id, or an unknown character's code point plus the vocab size.
POSITION_UNIT = 2**24
RANK_UNIT = 2**36
TOKEN_STEP = 2**62

_SPACE_MARKER = "▁"
_TEXT_BATCH_SIZE = 256


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary with byte fallback and no text normalization other than a leading space.

    ``pieces`` holds each matchable ``piece``, the ``steps`` that produce it at the start of a word
    and, for unigram models, its negative log probability as ``cost``. ``surfaces`` maps each token
    id to its decoded bytes, and ``byte_ids`` maps each byte value to its token id.
    """

    pieces: pa.Table
    surfaces: pa.Array
    byte_ids: list[int]

    @classmethod
    def load(cls, path: str | None = None) -> Self:
        """Load a ``.model`` file, by default ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``.

        The file is only needed on the driver.
        """
        return _load_model(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )

    @classmethod
    def from_scores(
        cls,
        surfaces: list[bytes],
        scores: dict[int, float],
        byte_ids: list[int],
        by_merges: bool,
    ) -> Self:
        """Build a model from each matchable id's score: a log probability or a merge priority."""
        piece_ids = {surfaces[token_id].decode(): token_id for token_id in scores}
        if by_merges:
            rank_by_score = {
                score: rank
                for rank, score in enumerate(sorted({*scores.values()})[::-1])
            }
            ranks = {
                piece: rank_by_score[scores[token_id]]
                for piece, token_id in piece_ids.items()
            }
            merges = {piece: _get_piece_merges(piece, ranks) for piece in piece_ids}
        else:
            merges = dict.fromkeys(piece_ids, [])
        piece_ids = {
            piece: token_id
            for piece, token_id in piece_ids.items()
            if merges[piece] is not None
        }
        steps = [
            [*merges[piece], TOKEN_STEP + token_id]
            for piece, token_id in piece_ids.items()
        ]
        columns = {"piece": list(piece_ids), "steps": steps}
        if not by_merges:
            columns["cost"] = [
                -float(scores[token_id]) for token_id in piece_ids.values()
            ]
        return cls(pa.table(columns), pa.array(surfaces, pa.large_binary()), byte_ids)

    @property
    def by_merges(self) -> bool:
        """Whether this is a BPE model."""
        return "cost" not in self.pieces.column_names

    @property
    def longest_piece(self) -> int:
        """The maximum piece length, in characters."""
        return pc.max(pc.utf8_length(self.pieces["piece"])).as_py()

    @property
    def unknown_step(self) -> int:
        """The base step for an out-of-vocabulary character, to which its code point is added."""
        return TOKEN_STEP + len(self.surfaces)

    @property
    def unknown_cost(self) -> float:
        """The cost of an out-of-vocabulary character in a unigram model."""
        return pc.max(self.pieces["cost"]).as_py() + UNKNOWN_PENALTY

    @functools.cached_property
    def tails(self) -> pa.Table:
        """A lookup table from each piece suffix (``tail``) to the ``longest`` piece it ends with.

        ``longest`` is that piece's length, or 1 if there is no such piece.
        """
        pieces = set(self.pieces["piece"].to_pylist())
        longest_match = {}
        for piece in sorted(pieces):
            for length in range(2, len(piece) + 1):
                suffix = piece[-length:]
                longest_match[suffix] = (
                    length if suffix in pieces else longest_match.get(suffix[1:], 1)
                )
        schema = pa.schema([("tail", pa.string()), ("longest", pa.int32())])
        return pa.table(
            {"tail": list(longest_match), "longest": list(longest_match.values())},
            schema=schema,
        )

    @functools.cached_property
    def endings(self) -> pa.Table:
        """A lookup table from each ``piece`` to the lattice edges for its suffixes.

        ``step`` is the step of its last character. ``edges`` lists every longer suffix that is a
        piece, with its ``length`` and ``steps``. For unigram models, both also have a ``cost``.
        """
        rows = {row["piece"]: row for row in self.pieces.to_pylist()}
        last_char_rows = [
            rows.get(piece[-1]) or {"steps": [self.unknown_step + ord(piece[-1])]}
            for piece in rows
        ]
        suffix_lists = (
            [piece[start:] for start in range(len(piece) - 1)] for piece in rows
        )
        edges = [
            [rows[s] | {"length": len(s)} for s in suffixes if s in rows]
            for suffixes in suffix_lists
        ]
        edge_type = pa.struct([("length", pa.int32()), *list(self.pieces.schema)[1:]])
        columns = {
            "piece": self.pieces["piece"],
            "step": [row["steps"][0] for row in last_char_rows],
            "edges": pa.array(edges, pa.list_(edge_type)),
        }
        if not self.by_merges:
            columns["cost"] = pa.array(
                [row.get("cost") for row in last_char_rows], pa.float64()
            )
        return pa.table(columns)

    @functools.cached_property
    def splitter(self) -> "WordSplitter":
        """The pre-tokenizer that splits texts into words for this vocabulary."""
        data, offsets = to_byte_buffers(self.pieces["piece"].combine_chunks())
        joinable = np.zeros((256, 256), bool)
        interior_positions = np.setdiff1d(np.arange(1, len(data)), offsets)
        joinable[data[interior_positions - 1], data[interior_positions]] = True
        joinable[:, 0x80:0xC0] = True
        return WordSplitter(~joinable.ravel())


@dataclass(frozen=True)
class WordSplitter:
    """Pre-tokenizer that splits between characters that are never adjacent in any piece.

    Every segmentation has a boundary there, so the resulting words can be encoded independently.
    They are shorter and repeat more often than space-delimited words, and also occur in scripts
    without spaces. ``parts`` flags, for each byte pair, whether a word boundary falls between them.
    """

    parts: np.ndarray

    def split(self, texts: pa.Array) -> EncodedWords:
        """Split texts into words, adding the leading space models expect to non-empty texts."""
        data, offsets = to_byte_buffers(texts)
        has_text = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][has_text], ord(" "))
        offsets = offsets + running_total(has_text)
        is_word_start = np.ones(len(data), bool)
        is_word_start[1:] = self.parts.take(data[:-1].astype(np.uint16) << 8 | data[1:])
        is_word_start[offsets[:-1][has_text]] = True
        word_starts = np.flatnonzero(is_word_start)
        return encode_words_from_offsets(
            data, word_starts, np.searchsorted(word_starts, offsets)
        )


def decode_batch(surfaces: pa.Array, token_ids: pa.Array) -> pa.Array:
    """Decode each id list. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
    text_chunks = []
    for start in range(0, len(token_ids), _TEXT_BATCH_SIZE):
        batch = token_ids[start : start + _TEXT_BATCH_SIZE]
        ids = batch.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < len(surfaces))
        data, offsets = to_byte_buffers(surfaces.take(ids[is_known]))
        lengths = batch.value_lengths().fill_null(0).to_numpy()
        bounds = running_total(is_known)[running_total(lengths)]
        encoded = from_byte_buffers(data, offsets[bounds]).to_pylist()
        decoded = [text.removeprefix(b" ").decode(errors="replace") for text in encoded]
        text_chunks.append(pa.array(decoded, pa.string()))
    return pa.chunked_array(text_chunks, pa.string()).combine_chunks()


@functools.cache
def _load_model(path: str) -> PieceModel:
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
    probe = "A  ﬁ\n"
    preserves_text = (
        processor.normalize(probe).replace(_SPACE_MARKER, " ") == f" {probe}"
    )
    if not (preserves_text and all(map(processor.is_byte, byte_ids))):
        raise ValueError(
            f"{path} must have byte fallback, a dummy prefix and no normalisation"
        )
    surfaces, scores = [b""] * len(processor), {}
    for token_id in range(len(processor)):
        if processor.is_unknown(token_id):
            surfaces[token_id] = processor.decode([token_id]).encode()
        elif not (
            processor.is_control(token_id)
            or processor.is_byte(token_id)
            or processor.is_unused(token_id)
        ):
            surfaces[token_id] = (
                processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ").encode()
            )
            scores[token_id] = processor.get_score(token_id)
    for value, token_id in enumerate(byte_ids):
        surfaces[token_id] = bytes([value])
    # BPE scores are negated merge ranks, so integer-valued scores identify a BPE model.
    by_merges = all(score.is_integer() for score in scores.values())
    return PieceModel.from_scores(surfaces, scores, byte_ids, by_merges)


def _get_piece_merges(piece: str, ranks: dict[str, int]) -> list[int] | None:
    """Return the BPE merges that build a piece from its characters, or ``None`` if unreachable."""
    boundaries, merges = apply_merges(piece, ranks)
    return merges if len(boundaries) <= 2 else None


def apply_merges(text: str, ranks: dict[str, int]) -> tuple[list[int], list[int]]:
    """Run BPE on a text of one or two pieces and return the final boundaries and merge steps."""
    boundaries = list(range(len(text) + 1))
    merges = []
    while candidates := [
        (ranks[text[start:end]] * RANK_UNIT + start * POSITION_UNIT, middle)
        for (start, middle), end in zip(pairwise(boundaries), boundaries[2:])
        if text[start:end] in ranks
    ]:
        merge, middle = min(candidates)
        merges.append(merge)
        boundaries.remove(middle)
    return boundaries, merges
