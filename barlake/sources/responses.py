"""Parse vendor responses: select each request's final attempt and extract its results.

A *response log* has one row per call: the request columns, a ``response_id`` that orders the
attempts of a request, an ``outcome`` and the ``body``. Live and recorded calls share this format.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from barlake import schemas
from barlake.functions.numbers import holds
from barlake.operators.bars import deduplicate_bars, normalise_bars
from barlake.operators.ranking import top_per_group
from barlake.sources.base import FetchResult
from barlake.storage import checkpoint_to_storage

logger = logging.getLogger(__name__)

# Call outcomes. Only REFUSED is retried, up to MAX_ATTEMPTS calls in total.
OK, REFUSED, ERROR = "ok", "bad_response", "error"
MAX_ATTEMPTS = 3

BAR_REQUEST_KEY = ("ticker", "from_date", "to_date")

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# Parse every field as a double: JSON has one numeric type, so a count may be 4, 4.0 or 4e0.
_NUMERIC_BAR_SCHEMA = schemas.record(
    **dict.fromkeys(("timestamp", *schemas.BAR_VALUES.names), schemas.DOUBLE)
)

# Enough bits to index a month of one-second bars, the largest response that is requested.
_RESULT_INDEX_BITS = 24

_MAX_LOGGED_TICKERS = 100


def get_final_attempts(
    responses_df: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return each request's first non-refused (or else last) response, with its ``attempts``."""
    ranked_df = top_per_group(responses_df, request_keys, ["response_id"], MAX_ATTEMPTS)
    window = Window.partitionBy(*request_keys)
    first_non_refused = F.min(
        F.when(F.col("outcome") != REFUSED, F.col("position"))
    ).over(window)
    attempts = F.coalesce(first_non_refused, F.max("position").over(window))
    attempts_df = ranked_df.withColumn("attempts", attempts)
    return attempts_df.where(F.col("position") == F.col("attempts")).drop("position")


def _wrap_body_in_envelope() -> Column:
    """Wrap ``body`` in a JSON envelope with a checksum, so that trailing text can be detected.

    Trailing text makes the envelope invalid, adds a key to it, or closes it before the checksum.
    """
    checksum = F.crc32("body").cast("string")
    return F.concat(
        F.lit('{"content":'), "body", F.lit(',"checksum":'), checksum, F.lit("}")
    )


def _parse_body(content_type: DataType) -> Column:
    schema = schemas.record(
        content=content_type, checksum=schemas.LONG, misfit=schemas.STRING
    )
    return F.from_json(_wrap_body_in_envelope(), schema, _STRICT_JSON_OPTIONS)


def _is_valid_json_object(parsed: Column) -> Column:
    is_well_formed = (
        holds(parsed["checksum"] == F.crc32("body")) & parsed["misfit"].isNull()
    )
    return is_well_formed & parsed["content"].isNotNull()


def resolve_requests(
    responses_df: DataFrame, request_keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per request with ``status``, ``attempts``, ``n_results`` and JSON ``results``.

    The status is ``failed`` unless the final attempt succeeded and its body is a well-formed JSON
    object. Otherwise it is ``ok``, or ``empty`` if the body contains no results.
    """
    body_schema = schemas.record(results=ArrayType(schemas.STRING))
    empty_array = F.array().cast(body_schema["results"].dataType)
    results = (
        F.when(F.col("outcome") != OK, None)
        .when(F.array_size(F.json_object_keys(_wrap_body_in_envelope())) != 2, None)
        .when(
            _is_valid_json_object(F.col("parsed")),
            F.coalesce("parsed.content.results", empty_array),
        )
        .when(
            _is_valid_json_object(_parse_body(schemas.record(results=schemas.STRING))),
            empty_array,
        )
    )
    n_results = F.col("n_results")
    status = (
        F.when(n_results > 0, "ok").when(n_results == 0, "empty").otherwise("failed")
    )
    # Parse the bodies before the shuffle, so that a report only has to shuffle the result counts.
    parsed_df = (
        responses_df.withColumn("parsed", _parse_body(body_schema))
        .withColumn("results", results)
        .withColumn("n_results", F.array_size("results"))
    )
    return get_final_attempts(parsed_df, request_keys).select(
        *request_keys,
        status.alias("status"),
        "attempts",
        F.zeroifnull("n_results").cast("long").alias("n_results"),
        "results",
        *keep,
    )


def explode_results(
    resolved_df: DataFrame, schema: StructType, *keep: str
) -> DataFrame:
    """Return one row per result with its ``result_index``. Fields of the wrong type are null."""
    exploded_df = resolved_df.select(
        *keep, F.posexplode("results").alias("result_index", "text")
    )
    # explode(array(...)) stops Spark from inlining from_json into every downstream field filter.
    parsed_result = F.explode(
        F.array(F.from_json("text", schema, _STRICT_JSON_OPTIONS))
    )
    parsed_df = exploded_df.withColumn("result", parsed_result)
    return parsed_df.select(*keep, "result_index", "result.*")


def build_bar_report(resolved_df: DataFrame) -> DataFrame:
    """Return the ``status``, ``attempts`` and ``n_bars`` of each bar request."""
    return resolved_df.select(
        *BAR_REQUEST_KEY, "status", "attempts", F.col("n_results").alias("n_bars")
    )


def read_bar_responses(responses_df: DataFrame) -> FetchResult:
    """Return the bars from successful requests, including duplicates, and a report on all requests.

    Each bar keeps its request's date range. ``seq`` orders by ``response_id``, then result index.
    """
    resolved_df = checkpoint_to_storage(
        resolve_requests(responses_df, BAR_REQUEST_KEY, keep=["response_id"])
    )
    results_df = explode_results(
        resolved_df, _NUMERIC_BAR_SCHEMA, *BAR_REQUEST_KEY, "response_id"
    )
    seq = F.shiftleft("response_id", _RESULT_INDEX_BITS).bitwiseOR(
        F.col("result_index")
    )
    bars_df = normalise_bars(
        results_df.withColumn("seq", seq), keep=["seq", "from_date", "to_date"]
    )
    return FetchResult(bars_df, build_bar_report(resolved_df))


def read_latest_bars(responses_df: DataFrame) -> FetchResult:
    """Return the deduplicated bars from successful requests and a report on all requests.

    Keeps the bar with the highest ``answer_id``, which becomes its ``seq``. Within a response, the
    last occurrence is kept.
    """
    resolved_df = checkpoint_to_storage(
        resolve_requests(responses_df, BAR_REQUEST_KEY, keep=["answer_id"])
    )
    results_df = explode_results(
        resolved_df, _NUMERIC_BAR_SCHEMA, "ticker", "answer_id"
    )
    bars_df = normalise_bars(
        results_df.withColumnRenamed("answer_id", "seq"), ["seq", "result_index"]
    )
    latest_df = deduplicate_bars(bars_df, F.struct("seq", "result_index")).drop(
        "result_index"
    )
    return FetchResult(latest_df, build_bar_report(resolved_df))


def aggregate_report_by_ticker(report_df: DataFrame) -> DataFrame:
    """Count the requests (total, failed and empty), calls and bars for each ticker."""
    return report_df.groupBy("ticker").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("status") == "failed").alias("n_failed"),
        F.count_if(F.col("status") == "empty").alias("n_empty"),
        F.sum("attempts").alias("n_calls"),
        F.sum("n_bars").alias("n_bars"),
    )


def failed_requests(report_df: DataFrame) -> DataFrame:
    return report_df.where(F.col("status") == "failed")


def log_failures(report_df: DataFrame) -> None:
    """Log a warning with the number of tickers that had failed requests and a capped list of them.

    This is informational only. Every fetch job also returns or stores its full report.
    """
    failed_tickers_df = failed_requests(report_df).select("ticker").distinct()
    tickers = [
        row.ticker
        for row in failed_tickers_df.orderBy("ticker").take(_MAX_LOGGED_TICKERS)
    ]
    if tickers:
        total = (
            failed_tickers_df.count()
            if len(tickers) == _MAX_LOGGED_TICKERS
            else len(tickers)
        )
        logger.warning("%d tickers had failed requests: %s", total, ", ".join(tickers))
