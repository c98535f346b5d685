"""Detect leaked credentials and link their related parts.

A credential has up to three parts: an identifier, a secret and an endpoint. *Strong* patterns
indicate a credential on their own and are always reported. *Weak* patterns, such as a username, a
host or a short password, are common in harmless text, so they are reported only if a complementary
part occurs nearby in the same paragraph.

Only built-in Spark expressions are used, and only candidate positions are shuffled.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from salesvane.llm.documents import join_document_results, document_key, bind_once
from salesvane.sources.staging import self_contained, stage

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"

# Maximum gap, in code points, between two parts of the same credential.
MAX_LINK_DISTANCE = 200


class CredentialPattern(NamedTuple):
    """A credential part: a ``value`` regex, its prefix regex ``before`` and a filter ``accepts``.

    Matches of a pattern are leftmost and non-overlapping, whether or not they pass the filter.
    """

    kind: str
    role: str
    strong: bool
    before: str
    value: str
    accepts: Callable[[Column], Column] = isnotnull


def _looks_random(value: Column) -> Column:
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9+/]")


_ASSIGNMENT_REGEX = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAME_REGEX = "password|passwd|secret|token|api_?key"
_USER_NAME_REGEX = "user(?:_?name|_?id)?|login|account|client_?id"
_VALUE_REGEX = "[A-Za-z0-9+/_.=-]+"
_BARE_KEY_REGEX = "(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])"
_URL_USER, _URL_PASSWORD = r"[^\s:/@]", r"[^\s/@]"

# This order breaks ties between spans with the same start position.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        True,
        f"(?i:{_SECRET_NAME_REGEX}){_ASSIGNMENT_REGEX}",
        _VALUE_REGEX,
        lambda v: length(v) > 11,
    ),
    CredentialPattern("access", IDENTIFIER, True, "", "AKIA[A-Z0-9]{14,}"),
    CredentialPattern("hex", SECRET, True, "", "[0-9a-f]{16,}"),
    CredentialPattern(
        "short_secret",
        SECRET,
        False,
        f"(?i:{_SECRET_NAME_REGEX}){_ASSIGNMENT_REGEX}",
        _VALUE_REGEX,
        lambda value: length(value).between(4, 11),
    ),
    CredentialPattern(
        "passphrase",
        SECRET,
        False,
        f"(?i:pwd|pass(?:phrase)?){_ASSIGNMENT_REGEX}",
        _VALUE_REGEX,
    ),
    CredentialPattern("bare_key", SECRET, False, "", _BARE_KEY_REGEX, _looks_random),
    CredentialPattern(
        "url_password", SECRET, False, f"://{_URL_USER}*+:", f"{_URL_PASSWORD}++(?=@)"
    ),
    CredentialPattern(
        "url_user", IDENTIFIER, False, "://", f"{_URL_USER}++(?=:{_URL_PASSWORD}++@)"
    ),
    CredentialPattern(
        "user",
        IDENTIFIER,
        False,
        f"(?i:{_USER_NAME_REGEX}){_ASSIGNMENT_REGEX}",
        r"[\w.@+-]{2,}",
    ),
    CredentialPattern(
        "endpoint",
        ENDPOINT,
        False,
        rf"(?:://(?:{_URL_PASSWORD}++@)?|(?i:host|server|endpoint){_ASSIGNMENT_REGEX}(?!\w++://))",
        r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::\d+)?",
    ),
    CredentialPattern(
        "address",
        ENDPOINT,
        False,
        r"(?=\d)(?<![\w./@=])",
        r"(?:\d{1,3}\.){3}\d{1,3}:\d+",
    ),
)

# A blank line ends a scope (paragraph).
_SCOPE_DELIMITER = CredentialPattern(
    "scope_end", "none", False, "", r"\n[\x20\t\r]*+\n"
)


def find_credentials(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """Add ``spans``: the credential parts found in each full text, ordered by start position.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` (0-based, in code points), a
    ``role``, and a flag for whether it is ``linked`` to a complementary part. The span covers only
    the value; the full match, including the name being assigned to, begins at ``match_start``. A
    secret is complementary to an identifier or endpoint unless either is all digits, which is more
    likely an order or card number.

    Null or empty text has no spans. Null ids are allowed, and duplicate rows get the same spans.
    Other columns pass through, and empty input returns an empty result.
    """
    if reach < 1:
        raise ValueError("the reach must be at least one code point")
    spans_df = _find_credential_spans(docs, reach)
    return join_document_results(
        docs, spans_df, lambda row: {"spans": coalesce(row["spans"], array())}
    )


@self_contained
def _find_credential_spans(docs: DataFrame, reach: int) -> DataFrame:
    candidates = stage(_extract_candidates(docs))
    span_columns = ["start", "shape", "kind", "end", "role", "match_start"]
    strong_df = candidates.filter("strong").select(
        "key", *span_columns, lit(False).alias("linked")
    )
    linked_df = _find_linked_parts(candidates.filter("linkable"), reach).select(
        "key", *span_columns, lit(True)
    )
    sorted_spans = sort_array(collect_list(struct(*span_columns, "linked")))
    output_fields = ("kind", "start", "end", "role", "linked", "match_start")
    spans = transform(
        sorted_spans, lambda span: struct(*(span[f].alias(f) for f in output_fields))
    )
    return (
        strong_df.union(linked_df)
        .groupBy("key", *span_columns)
        .agg(F.max("linked").alias("linked"))
        .groupBy("key")
        .agg(spans.alias("spans"))
    )


def _extract_candidates(docs: DataFrame) -> DataFrame:
    """Return one row per candidate part, with its position and scope index."""

    def append_scope_delimiters(part_matches: Column) -> Column:
        return when(
            size(part_matches) > 0,
            concat(
                part_matches,
                _extract_matches(_SCOPE_DELIMITER, len(CREDENTIAL_PATTERNS)),
            ),
        )

    matches = bind_once(
        concat(
            *map(_extract_matches, CREDENTIAL_PATTERNS, range(len(CREDENTIAL_PATTERNS)))
        ),
        append_scope_delimiters,
    )
    end = F.sum("advance").over(Window.partitionBy("key", "shape").orderBy("turn"))
    is_scope_delimiter = col("kind") == _SCOPE_DELIMITER.kind
    scope = count_if(is_scope_delimiter).over(
        Window.partitionBy("key").orderBy("start")
    )
    return (
        docs.select(document_key().alias("key"), "text")
        .select("key", inline(matches))
        .distinct()
        .repartition("key")
        .withColumn("end", end)
        .withColumn("start", col("end") - col("length"))
        .withColumn("match_start", col("end") - col("match_length"))
        .withColumn("scope", scope)
        .filter(col("accepted") & ~is_scope_delimiter)
        .drop("turn", "advance", "length", "match_length", "accepted")
    )


def _extract_matches(shape: CredentialPattern, number: int) -> Column:
    """Extract the matches of one pattern, each with its end offset relative to the previous match.

    Spark does not return match positions, so the regex is extended to consume the text skipped
    since the previous match. A cumulative sum of those lengths then gives the positions.
    """
    pattern = f"{shape.before}({shape.value})"
    anchored_pattern = lit(rf"\G(?s:.*?){pattern}")
    raw_matches = arrays_zip(
        regexp_extract_all("text", anchored_pattern, 0).alias("stretch"),
        regexp_extract_all("text", lit(pattern), 0).alias("whole"),
        regexp_extract_all("text", lit(pattern), 1).alias("value"),
    )

    def build_match_struct(raw_match: Column, match_index: Column) -> Column:
        value = raw_match["value"]
        return struct(
            lit(number).alias("shape"),
            lit(shape.kind).alias("kind"),
            lit(shape.role).alias("role"),
            lit(shape.strong).alias("strong"),
            match_index.alias("turn"),
            length(raw_match["stretch"]).alias("advance"),
            length(raw_match["whole"]).alias("match_length"),
            length(value).alias("length"),
            shape.accepts(value).alias("accepted"),
            value.rlike(r"\D").alias("linkable"),
        )

    return when(
        col("text").rlike(pattern), transform(raw_matches, build_match_struct)
    ).otherwise(array())


def _find_linked_parts(candidates: DataFrame, reach: int) -> DataFrame:
    """Return parts within ``reach`` of a complementary part in the same scope, possibly duplicated.

    The range join is implemented as an equi-join on bins of ``reach`` code points. Few parts fit in
    one bin, so the cost stays linear even for a dump of a million keys.
    """

    def explode_bins(range_start: Column, range_end: Column) -> Column:
        return explode(
            sequence(floor(range_start / reach), floor(range_end / reach))
        ).alias("stretch")

    start = col("start")
    end = col("end")
    is_secret = col("role") == SECRET
    binned_df = candidates.select(
        "*", explode_bins(start, end), is_secret.alias("for_secret")
    )
    counterparts_df = candidates.select(
        struct("key", "scope", "start", "end", (~is_secret).alias("for_secret")).alias(
            "offer"
        ),
        explode_bins(start - reach, end + reach),
    ).withColumnRenamed("stretch", "offer_stretch")
    counterpart = col("offer")
    key_conditions = [
        col(name) == counterpart[name] for name in ("key", "scope", "for_secret")
    ]
    gap = greatest(start - counterpart["end"], counterpart["start"] - end)
    range_conditions = [col("stretch") == col("offer_stretch"), gap.between(0, reach)]
    return binned_df.join(
        counterparts_df, key_conditions + range_conditions, "left_semi"
    )
