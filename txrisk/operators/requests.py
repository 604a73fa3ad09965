"""Request validation, scoring and counters, shared by batch (log table) and streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnull, struct, when

from txrisk.functions import strict_json
from txrisk.models import LogisticModel
from txrisk.operators.features import EntityFeatures, add_features
from txrisk.operators.scoring import score
from txrisk.schemas import FEATURES

# The required fields of a request body. Each maps to a column of the same name in lower case.
NUMBER_FIELDS = ("TX_AMOUNT", "TX_TIME_SECONDS")
ID_FIELDS = ("TERMINAL_ID", "CUSTOMER_ID")


def validate_requests(requests: DataFrame, strict_ids: bool = False) -> DataFrame:
    """Parse each ``body`` into four typed columns and set ``status`` to 'ok', or to 'invalid' with a ``reason``.

    A valid request has a ``transaction_id`` and a body that is a single strict JSON object whose four fields
    are finite numbers, quoted or not. Fractional ids are truncated toward zero, or rejected with ``strict_ids``.
    The typed columns of an invalid request are all null. Spark's JSON parser also rejects a body that is nested
    more than 1,000 levels deep or has a key longer than 50,000 characters.
    """
    parse_id = strict_json.whole_long if strict_ids else strict_json.truncated_long
    parsers = dict.fromkeys(NUMBER_FIELDS, strict_json.finite_double) | dict.fromkeys(
        ID_FIELDS, parse_id
    )
    numbers = col("_numbers")
    values = struct(
        *(
            parse(numbers[index]).alias(field)
            for index, (field, parse) in enumerate(parsers.items())
        )
    )

    parsed = col("_parsed")
    reason = when(isnull("transaction_id"), "transaction_id is missing")
    reason = reason.when(parsed.isNull(), "body is not a JSON object")
    for field in parsers:
        reason = reason.when(parsed[field].isNull(), f"{field} is missing or unusable")

    return (
        requests.withColumn(
            "_numbers", strict_json.extract_number_fields(col("body"), list(parsers))
        )
        .withColumn("_values", when(numbers.isNotNull(), values))
        # The generator blocks predicate pushdown, which would make each predicate re-parse the body.
        .withColumn("_parsed", explode(array("_values")))
        .withColumn("reason", reason)
        .selectExpr(
            *requests.columns,
            "if(reason IS NULL, 'ok', 'invalid') AS status",
            *(
                f"CASE WHEN reason IS NULL THEN _parsed.{field} END AS {field.lower()}"
                for field in parsers
            ),
            "reason",
        )
    )


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Parse the requests and return only the valid ones."""
    return validate_requests(requests).filter("status = 'ok'")


def enrich_requests(validated: DataFrame, entities: EntityFeatures) -> DataFrame:
    """Add the features. ``status`` stays 'ok' only if all seven are non-null; otherwise it names the first failed check."""
    status_expr = f"""CASE WHEN status != 'ok' THEN status
                      WHEN NOT known_customer THEN 'unknown_customer'
                      WHEN NOT known_terminal THEN 'unknown_terminal'
                      WHEN {" OR ".join(f"{name} IS NULL" for name in FEATURES)} THEN 'bad_features'
                      ELSE 'ok' END"""
    return add_features(validated, entities).withColumn("status", expr(status_expr))


def answer_requests(
    validated: DataFrame, entities: EntityFeatures, model: LogisticModel
) -> DataFrame:
    """Enrich and score every request, adding ``is_fraud``, which is null unless ``status`` is 'ok'."""
    scored = score(enrich_requests(validated, entities), model)
    return scored.withColumn(
        "is_fraud", expr("CASE WHEN status = 'ok' THEN prediction END")
    )


def count_requests_by_entity(valid_requests: DataFrame) -> DataFrame:
    """Return ``n_requests`` per ``kind`` and ``entity_id``. Each valid request counts for both its customer and terminal."""
    unpivoted = valid_requests.selectExpr(
        "stack(2, 'customer', customer_id, 'terminal', terminal_id) AS (kind, entity_id)"
    )
    return unpivoted.groupBy("kind", "entity_id").agg(expr("count(*) AS n_requests"))


def count_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row of totals. Attempts exclude invalid requests, and errors are attempts that couldn't be scored."""
    return responses.selectExpr(
        "count(*) AS n_requests",
        "count_if(status = 'invalid') AS n_invalid",
        "count_if(status != 'invalid') AS n_attempts",
        "count_if(status NOT IN ('invalid', 'ok')) AS n_errors",
        "count_if(is_fraud = 1) AS n_frauds",
    )


def service_counters(responses: DataFrame) -> DataFrame:
    """Count requests and outcomes in a single aggregation, returning a ``total`` per ``counter`` and ``entity``."""
    increments = responses.filter("status != 'invalid'").selectExpr("""stack(5,
        'customer_count', string(customer_id),
        'terminal_count', string(terminal_id),
        'attempt_count', 'all',
        'error_count', CASE WHEN status != 'ok' THEN 'all' END,
        'fraud_count', CASE WHEN is_fraud = 1 THEN 'all' END) AS (counter, entity)""")
    return (
        increments.filter("entity IS NOT NULL")
        .groupBy("counter", "entity")
        .agg(expr("count(*) AS total"))
    )
