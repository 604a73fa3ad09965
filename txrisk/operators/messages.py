"""Request and response wire formats for the streaming scorer.

A request is a bare JSON array of the seven standardised features as 32-bit floats. The response has the
same key, plus ``status`` and ``model_version`` headers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, from_json, when

from txrisk.functions.strict_json import parse_float_array
from txrisk.functions.vectors import is_complete_vector
from txrisk.models import LogisticModel
from txrisk.operators.scoring import score
from txrisk.schemas import FEATURES, VECTOR_COL
from txrisk.sources.topics import NO_HEADERS

_FLOAT_VECTOR_EXPR = f"CAST({VECTOR_COL} AS array<float>)"

# Response payload. Consumers expect MLlib's JSON format for dense vectors, {"type":1,"values":[...]}.
_RESPONSE_EXPR = f"""to_json(named_struct(
    'scaledFeatures', named_struct('type', 1, 'values', CAST({VECTOR_COL} AS array<double>)),
    'rawPrediction', named_struct('type', 1, 'values', array(-margin, margin)),
    'probability', named_struct('type', 1, 'values', array(1 - probability, probability)),
    'prediction', double(prediction)))"""
_RESPONSE_SCHEMA = """
    rawPrediction struct<values: array<double>>, probability struct<values: array<double>>, prediction double"""
_ERROR_RESPONSE_EXPR = "to_json(named_struct('error', 'not an array of seven finite numbers', 'payload', value))"


def encode_vectors(vectors: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Encode each vector that is complete as 32-bit floats into a message keyed by the colon-separated ``key_cols``."""
    encodable = vectors.filter(is_complete_vector(expr(_FLOAT_VECTOR_EXPR)))
    return encodable.selectExpr(
        f"concat_ws(':', {', '.join(key_cols)}) AS key",
        f"to_json({_FLOAT_VECTOR_EXPR}) AS value",
        NO_HEADERS,
    )


def find_unencodable_vectors(vectors: DataFrame) -> DataFrame:
    """Return the rows that :func:`encode_vectors` drops, with a ``reason`` column."""
    reason = when(is_complete_vector(VECTOR_COL), "beyond_32_bits").otherwise(
        "incomplete"
    )
    return vectors.filter(~is_complete_vector(expr(_FLOAT_VECTOR_EXPR))).withColumn(
        "reason", reason
    )


def decode_vectors(messages: DataFrame, payload_col: str = "value") -> DataFrame:
    """Add ``scaled_features`` and ``status``: 'ok', or 'invalid' with a null vector. The payload is parsed, never evaluated."""
    # The generator prevents each downstream predicate from re-parsing the payload.
    parsed = messages.withColumn(
        VECTOR_COL, explode(array(parse_float_array(col(payload_col), len(FEATURES))))
    )
    validated = parsed.withColumn(
        VECTOR_COL, when(is_complete_vector(VECTOR_COL), col(VECTOR_COL))
    )
    return validated.withColumn(
        "status", expr(f"if({VECTOR_COL} IS NULL, 'invalid', 'ok')")
    )


def score_messages(
    messages: DataFrame, model: LogisticModel, version: int
) -> DataFrame:
    """Return exactly one response per message: its scores, or an error containing the original payload."""
    return score(decode_vectors(messages), model, VECTOR_COL).selectExpr(
        "key",
        f"if(status = 'ok', {_RESPONSE_EXPR}, {_ERROR_RESPONSE_EXPR}) AS value",
        f"map('status', status, 'model_version', '{version}') AS headers",
    )


def decode_responses(responses: DataFrame) -> DataFrame:
    """Parse published responses into columns. The scores and raw ``answer`` are null where ``status`` is 'invalid'."""
    return (
        responses.withColumn(
            "answer", expr("CASE WHEN headers['status'] = 'ok' THEN value END")
        )
        .withColumn("fields", from_json("answer", _RESPONSE_SCHEMA))
        .selectExpr(
            "key",
            "headers['status'] AS status",
            "bigint(headers['model_version']) AS model_version",
            "get(fields.rawPrediction.values, 1) AS margin",
            "get(fields.probability.values, 1) AS probability",
            "int(fields.prediction) AS prediction",
            "answer",
        )
    )
