"""Tests for text fingerprints, compared with exact Jaccard similarity."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from salesvane.llm.fingerprints import (
    Fingerprinter,
    fingerprint_to_hex,
    add_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    documents,
    generate_text,
)
from tests.support import get_physical_plan


def jaccard_similarity(*texts: str) -> float:
    a, b = (
        {tuple(w[n : n + 5]) for n in range(max(len(w) - 4, 1))}
        for w in map(str.split, texts)
    )
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(
    "fingerprinter", [Fingerprinter(), Fingerprinter(bins=512, bits=1)]
)
def test_similarity_estimate_is_unbiased_for_sparse_and_full_bins(spark, fingerprinter):
    pairs = [
        tuple(
            f"{generate_text(n, num_words * n // 20)} {generate_text(n + offset, num_words // 2)}"
            for offset in (100, 200)
        )
        for num_words in (2, 12, 60, 2_000)
        for n in range(40)
    ]
    pairs.append(
        tuple(
            f"{generate_text(1, 50_000)} {generate_text(seed, 50_000)}"
            for seed in (2, 3)
        )
    )
    pairs_df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*pairs)))))
    fingerprints = pairs_df.select(
        *(fingerprinter.fingerprint(col(name)).alias(name) for name in "ab")
    )
    estimates = (
        fingerprints.select(fingerprinter.likeness(col("a"), col("b")))
        .toArrow()[0]
        .to_numpy()
    )
    errors = estimates - [jaccard_similarity(*pair) for pair in pairs]
    assert np.abs(errors).max() < 0.17 and abs(errors.mean()) < 0.015
    assert 0 <= estimates.min() and estimates.max() <= 1


def test_edge_case_fingerprints_map_one_to_one_to_normalized_words(spark):
    records = [*EDGE_CASE_ROWS, (1, "TWO \n texts"), (2, "É"), (3, "é")]
    result = add_fingerprints(documents(spark, records))
    result_rows = collect_and_check_rows(
        result.withColumn("fingerprint", fingerprint_to_hex(col("fingerprint")))
    )
    pairs = {
        (tuple((r["text"] or "").encode().lower().split()), r["fingerprint"])
        for r in result_rows
    }
    assert len(result_rows) == len(records) and all(
        len(row["fingerprint"]) == 256 for row in result_rows
    )
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert "Exchange" not in get_physical_plan(
        result
    ) and "Python" not in get_physical_plan(result)


def test_handles_empty_input(spark):
    assert collect_and_check_rows(add_fingerprints(documents(spark, []))) == []


def test_rejects_invalid_bin_count():
    with pytest.raises(ValueError):
        Fingerprinter(bins=100)
