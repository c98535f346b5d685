"""SentencePiece encoding and decoding, with the segmentation lattice built from DataFrame joins.

Each distinct word in the corpus is segmented once. Its character positions are exploded and their
substrings joined to the piece table. The matches are grouped by word to form the lattice edges, and
``aggregate`` runs the Viterbi recursion over them. All pieces ending at a position are suffixes of
the longest one, so only the longest is searched for, and they are fetched together as one row.

For a unigram model, the best path has the lowest total cost. BPE is usually run greedily, but it
also has a best path: always applying the earliest possible merge yields the segmentation whose
sorted merge list is lexicographically smallest. The same recursion finds it by using lists as
costs, and so produces exactly the same ids as the ``sentencepiece`` library.

The most frequent words are broadcast to avoid hot join keys. The rest are looked up with a join.
"""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    flatten,
    from_json,
    least,
    lit,
    nvl2,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from salesvane.llm.batches import (
    EncodedWords,
    lists,
    configure_arrow_batch_size,
    release_memory,
    running_total,
    iter_text_chunks,
    text_udf,
)
from salesvane.llm.documents import join_document_results, document_key
from salesvane.llm.long_words import LongWordSegmenter
from salesvane.llm.piece_model import (
    POSITION_UNIT,
    TOKEN_STEP,
    PieceModel,
    WordSplitter,
    decode_batch,
)
from salesvane.operators.joins import skew_safe_join
from salesvane.session import get_shuffle_partitions
from salesvane.sources.staging import (
    mark_materialized,
    drop_staged,
    self_contained,
    stage,
)

# Maximum size in bytes of the broadcast common words and their token ids.
COMMON_WORD_BYTES = 24 << 20

# Each word expands to dozens of lattice edges, so partitions are sized by word count, not bytes.
WORDS_PER_TASK = 50_000

# The Viterbi fold is quadratic in word length, so longer words use backpointers instead, with
# identical ids. Words are split wherever no piece could continue, so very few reach this length.
LONGEST_FOLDED_WORD = 1024


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    common_word_bytes: int = COMMON_WORD_BYTES,
    verify: bool = False,
) -> DataFrame:
    """Add the ``token_ids`` of each full text, which ``decode`` restores losslessly.

    With ``verify``, also decode the ids and add ``round_trip``, true if they reproduce the text.

    Out-of-vocabulary characters fall back to bytes. This includes U+2581, which the library would
    convert to a space. Otherwise the ids match the library's, regardless of word length.

    A null or empty text has no tokens. Null ids are allowed, and duplicate rows get the same
    tokens. Other columns pass through, and empty input produces an empty result.
    """
    spark = docs.sparkSession
    configure_arrow_batch_size(spark)
    vocabulary = _build_segmented_vocabulary(docs, model)
    is_common = col("count") >= _find_common_word_threshold(
        vocabulary, common_word_bytes
    )
    serialized_words = _serialize_common_words(
        vocabulary.filter(is_common).select("word", "ids").toArrow()
    )
    release_memory()
    lexicon = _Lexicon(model.splitter, spark.sparkContext.broadcast(serialized_words))
    rare_word_ids = _lookup_rare_word_ids(
        docs, mark_materialized(vocabulary.filter(~is_common)), lexicon
    )
    drop_staged(vocabulary)
    surfaces = model.surfaces

    def encode_batch(texts: pa.Array, missing_ids: pa.Array) -> pa.Array:
        columns = {"token_ids": lexicon.assemble(texts, missing_ids)}
        if verify:
            columns["round_trip"] = pc.equal(
                decode_batch(surfaces, columns["token_ids"]), texts
            )
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def build_output_columns(rare_lookup: Column) -> dict[str, Column]:
        field_types = {"token_ids": "array<int>"} | (
            {"round_trip": "boolean"} if verify else {}
        )
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in field_types.items()
        )
        result = text_udf(encode_batch, schema)("text", rare_lookup["ids"])
        return {name: result[name] for name in field_types}

    return join_document_results(docs, rare_word_ids, build_output_columns)


def decode(token_ids: Column, model: PieceModel) -> Column:
    """Decode token ids to text. A null list yields an empty string, and control ids are skipped."""
    surfaces = model.surfaces

    def decode_ids(batch: pa.Array) -> pa.Array:
        return decode_batch(surfaces, batch)

    return arrow_udf(decode_ids, "string")(token_ids)


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add to distinct rows the ``ids`` on the best path through the lattice of their ``word``."""
    # Safe to broadcast: the piece tables scale with the model file, not the corpus.
    suffix_edges = broadcast(words.sparkSession.createDataFrame(model.endings))
    end = col("end")
    step = coalesce("step", F.ascii("piece").cast("long") + model.unknown_step)
    position_fields = [
        "end",
        (step + (end - 1).cast("long") * POSITION_UNIT).alias("step"),
        "edges",
    ]
    if not model.by_merges:
        position_fields.append(coalesce("cost", lit(model.unknown_cost)).alias("cost"))
    best_path = _viterbi(sort_array("places"), model)
    return (
        _find_longest_pieces(words, model)
        .join(suffix_edges, "piece", "left")
        .groupBy(*words.columns)
        .agg(collect_list(struct(*position_fields)).alias("places"))
        .select(*words.columns, _token_ids(best_path, model).alias("ids"))
    )


def _find_longest_pieces(words: DataFrame, model: PieceModel) -> DataFrame:
    """Find the longest ``piece`` ending at each ``end`` position, falling back to one character.

    Any suffix of a piece suffix is also one, so this can use binary search, with one join per step.
    """
    suffixes = broadcast(words.sparkSession.createDataFrame(model.tails))
    end = col("end")

    def get_suffix(length: Column) -> Column:
        return when(length <= end, col("word").substr(end - length + 1, length))

    positions = words.withColumn("end", explode(sequence(lit(1), F.length("word"))))
    positions = positions.withColumns({"matched": lit(1), "length": lit(1)})
    for power in reversed(range((model.longest_piece - 1).bit_length())):
        probe_length = col("matched") + 2**power
        positions = positions.join(
            suffixes, get_suffix(probe_length) == col("tail"), "left"
        ).select(
            *words.columns,
            "end",
            nvl2("longest", probe_length, "matched").alias("matched"),
            coalesce("longest", "length").alias("length"),
        )
    return positions.select(
        *words.columns, "end", get_suffix(col("length")).alias("piece")
    )


def _viterbi(places: Column, model: PieceModel) -> Column:
    """Return the steps of the best path, accumulating the best path ending at each position.

    Every character has a step, even if it is out of vocabulary, so every position is reachable.
    That step sorts after all earlier ones, so it can be appended without re-sorting.
    """

    def append_edge_steps(steps: Column, edge: Column, start: Column) -> Column:
        offset = start.cast("long") * POSITION_UNIT
        return flatten(
            array(steps, transform(edge["steps"], lambda step: step + offset))
        )

    empty_steps = array().cast("array<long>")
    if model.by_merges:
        empty_path = empty_steps

        def extend_with_char(path: Column, position: Column) -> Column:
            return array_append(path, position["step"])

        def extend_with_edge(path: Column, edge: Column, start: Column) -> Column:
            return sort_array(append_edge_steps(path, edge, start))

    else:

        def make_path(cost: Column, steps: Column) -> Column:
            return struct(cost.alias("cost"), steps.alias("steps"))

        empty_path = make_path(lit(0.0), empty_steps)

        def extend_with_char(path: Column, position: Column) -> Column:
            steps = array_append(path["steps"], position["step"])
            return make_path(path["cost"] + position["cost"], steps)

        def extend_with_edge(path: Column, edge: Column, start: Column) -> Column:
            return make_path(
                path["cost"] + edge["cost"],
                append_edge_steps(path["steps"], edge, start),
            )

    def append_best_path(best_paths: Column, position: Column) -> Column:
        def build_candidate(edge: Column) -> Column:
            start = position["end"] - edge["length"]
            return extend_with_edge(best_paths[start], edge, start)

        best_edge_path = array_min(transform(position["edges"], build_candidate))
        return array_append(
            best_paths,
            least(
                extend_with_char(element_at(best_paths, -1), position), best_edge_path
            ),
        )

    best_path = element_at(aggregate(places, array(empty_path), append_best_path), -1)
    return best_path if model.by_merges else best_path["steps"]


def _token_ids(steps: Column, model: PieceModel) -> Column:
    """Convert a path's steps to token ids, using byte fallback for out-of-vocabulary characters."""
    byte_ids = from_json(lit(str(model.byte_ids)), "array<int>")
    vocab_size = len(model.surfaces)

    def step_to_ids(step: Column) -> Column:
        token_id = (step % POSITION_UNIT).cast("int")
        fallback_ids = transform(
            _encode_utf8(token_id - vocab_size), lambda byte: byte_ids[byte]
        )
        return when(token_id < vocab_size, array(token_id)).otherwise(fallback_ids)

    return flatten(
        transform(F.filter(steps, lambda step: step >= TOKEN_STEP), step_to_ids)
    )


def _encode_utf8(code_point: Column) -> Column:
    def encode_bytes(prefix: int, num_trailing: int) -> Column:
        trailing_bytes = (
            0x80 + shiftright(code_point, 6 * n) % 64
            for n in reversed(range(num_trailing))
        )
        return array(prefix + shiftright(code_point, 6 * num_trailing), *trailing_bytes)

    return (
        when(code_point < 0x80, encode_bytes(0, 0))
        .when(code_point < 0x800, encode_bytes(0xC0, 1))
        .when(code_point < 0x10000, encode_bytes(0xE0, 2))
        .otherwise(encode_bytes(0xF0, 3))
    )


@self_contained
def _build_segmented_vocabulary(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``count`` and token ``ids``."""
    count_partition = functools.partial(_count_words, model.splitter)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "word string, count long"
    )
    words = stage(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    is_long = F.length("word") > LONGEST_FOLDED_WORD
    word_count, long_count = words.agg(count("*"), count_if(is_long)).first()
    num_partitions = max(
        get_shuffle_partitions(docs.sparkSession), word_count // WORDS_PER_TASK
    )
    short_words = (
        words.filter(~is_long)
        .repartition(num_partitions, "word")
        .sortWithinPartitions("word")
    )
    segmented = segment_words(short_words, model)
    if not long_count:
        return segmented
    segment_udf = text_udf(
        LongWordSegmenter(model.pieces, model.byte_ids).segment, "array<int>"
    )
    long_words = words.filter(is_long).repartition(
        min(num_partitions, long_count), "word"
    )
    return segmented.unionByName(long_words.withColumn("ids", segment_udf("word")))


def _count_words(
    splitter: WordSplitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for texts in iter_text_chunks(batches):
        words = splitter.split(texts)
        counts = np.bincount(words.codes)
        yield pa.record_batch(
            {"word": words.distinct.cast(pa.string()), "count": counts}
        )


def _find_common_word_threshold(vocabulary: DataFrame, budget_bytes: int) -> int:
    """Return the lowest power of two such that words with at least that count fit in the budget."""
    entry_bytes = octet_length("word") + 4 * size("ids") + 12
    power = (F.length(F.bin("count")) - 1).alias("power")
    for power, size_bytes in sorted(
        vocabulary.groupBy(power).agg(F.sum(entry_bytes)).collect()
    )[::-1]:
        budget_bytes -= size_bytes
        if budget_bytes < 0:
            return 2 ** (power + 1)
    return 1


@self_contained
def _lookup_rare_word_ids(
    docs: DataFrame, vocabulary: DataFrame, lexicon: "_Lexicon"
) -> DataFrame:
    """Return, per document ``key``, the ``ids`` of each word missing from the lexicon, in order."""
    rare_words = posexplode(text_udf(lexicon.missing_words, "array<string>")("text"))
    keyed_docs = docs.select(document_key().alias("key"), "text")
    occurrences = stage(keyed_docs.select("key", rare_words.alias("turn", "word")))
    return (
        skew_safe_join(occurrences, vocabulary, ["word"], spread_by=["key", "turn"])
        .groupBy("key")
        .agg(sort_array(collect_set(struct("turn", "ids")))["ids"].alias("ids"))
    )


def _serialize_common_words(common_words: pa.Table) -> bytes:
    words = common_words["word"].cast(pa.large_binary())
    ids = common_words["ids"]
    batch = pa.record_batch(
        {"word": words.combine_chunks(), "ids": ids.combine_chunks()}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


@dataclass(frozen=True)
class _Lexicon:
    """Lookup table of common words and their ids, compressed and broadcast once per executor."""

    splitter: WordSplitter
    packed: Broadcast

    @functools.cached_property
    def common(self) -> pa.RecordBatch:
        """The deserialized table of each common ``word`` and its token ``ids``."""
        return pa.ipc.open_stream(self.packed.value).read_next_batch()

    def missing_words(self, texts: pa.Array) -> pa.Array:
        """Return the words of each text that are not in the lexicon."""
        words, row_indices = self._look_up(texts)
        missing = words.distinct.take(words.codes[row_indices < 0]).cast(pa.string())
        return lists(missing, running_total(row_indices < 0)[words.bounds])

    def assemble(self, texts: pa.Array, missing_ids: pa.Array) -> pa.Array:
        """Return each text's token ids, merging lexicon ids with those of its ``missing_words``."""
        words, row_indices = self._look_up(texts)
        is_missing = row_indices < 0
        common_ids = self.common["ids"].take(row_indices[~is_missing])
        combined_ids = pa.concat_arrays(
            [common_ids, missing_ids.flatten().cast(common_ids.type)]
        )
        positions = np.where(
            is_missing, len(common_ids) + np.cumsum(is_missing), np.cumsum(~is_missing)
        )
        ids_by_word = combined_ids.take(positions - 1)
        return lists(
            ids_by_word.flatten(), ids_by_word.offsets.to_numpy()[words.bounds]
        )

    def _look_up(self, texts: pa.Array) -> tuple[EncodedWords, np.ndarray]:
        """Return the words of the texts and each word's lexicon row index, or -1 if missing."""
        words = self.splitter.split(texts)
        codes = (
            pc.index_in(self.common["word"], words.distinct).fill_null(-1).to_numpy()
        )
        row_indices = np.full(len(words.distinct), -1)
        row_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        return words, row_indices[words.codes]
