"""Matching payments to reports of compromised terminals and customers."""

from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, expr, lit, posexplode, sequence

from txrisk.functions.draws import DEFAULT_SEED
from txrisk.operators.lookups import Lookup, join_lookups
from txrisk.operators.sampling import sample_per_day
from txrisk.session import run_concurrently
from txrisk.sources.tables import materialize_to_scratch

_PAYMENT_DATE_EXPR = "CAST(tx_datetime AS date)"


@dataclass(frozen=True)
class CompromiseType:
    """An incident type: the kind of entity affected and the duration in days, including the start date."""

    kind: str
    counterpart: str
    days: int
    drawn_per_day: int

    @property
    def id_column(self) -> str:
        """The join key that identifies the compromised entity in payments and incidents."""
        return f"{self.kind}_id"

    @property
    def hit_column(self) -> str:
        """The boolean column that flags payments covered by an incident of this type."""
        return f"{self.kind}_hit"

    @property
    def dates_column(self) -> str:
        """The array column holding the start dates of the incidents that cover a payment."""
        return f"{self.kind}_incidents"


# Duration of each compromise type, and the number of new incidents per day when they are sampled.
TERMINAL_COMPROMISE = CompromiseType(
    "terminal", counterpart="customer_id", days=28, drawn_per_day=2
)
CUSTOMER_COMPROMISE = CompromiseType(
    "customer", counterpart="terminal_id", days=14, drawn_per_day=3
)


@dataclass(frozen=True)
class Calendar:
    """Incident reports of one compromise type, indexed to turn the range join into a lookup with one row per key.

    Dates are bucketed into periods of one compromise duration, so each report overlaps at most two. Each
    (entity, period) row lists the distinct start dates of overlapping incidents: fewer than twice the period's
    length in days, however often the entity is reported. Carried-over incidents cover the start of the period
    and the others cover its end, so two boundary dates are enough to determine which days are covered.
    """

    compromise: CompromiseType
    lookup: Lookup

    @classmethod
    def of(cls, incidents: DataFrame, compromise: CompromiseType) -> "Calendar":
        """Index the incident reports, ignoring those with a null start date or a null id for this compromise type."""
        first_period, last_period = (
            _date_bucket(date_col, compromise)
            for date_col in ("start_date", "last_date")
        )
        periods = (
            incidents.dropna(subset=[compromise.id_column, "start_date"])
            .withColumn("last_date", date_add("start_date", compromise.days - 1))
            .select(
                "*",
                posexplode(sequence(first_period, last_period)).alias(
                    "carried_over", "_period"
                ),
            )
            .groupBy(compromise.id_column, "_period")
            .agg(
                expr("sort_array(collect_set(start_date)) AS _starts"),
                expr(
                    "max(last_date) FILTER (WHERE carried_over = 1) AS _covered_until"
                ),
                expr(
                    "min(start_date) FILTER (WHERE carried_over = 0) AS _covered_from"
                ),
            )
        )
        return cls(compromise, Lookup.of(periods, compromise.id_column, "_period"))

    def for_many_joins(self) -> "Calendar":
        """Prepare the calendar for repeated joins across micro-batches."""
        return replace(self, lookup=self.lookup.for_many_joins())

    def match(self, payments: DataFrame, reused: bool = False) -> DataFrame:
        """Add the compromise type's ``hit_column`` and ``dates_column``, with dates in ascending order.

        Unmatched payments get false and an empty array, never null. Overlapping reports don't duplicate rows.
        Set ``reused`` if the result will be read more than once: unless the calendar is tiny, the join is then
        materialized to avoid repeating the shuffle or the broadcast through the driver.
        """
        hit_expr = f"coalesce({_PAYMENT_DATE_EXPR} <= _covered_until OR {_PAYMENT_DATE_EXPR} >= _covered_from, false)"
        joined = join_lookups(self._keyed(payments), self.lookup)
        return (
            materialize_to_scratch(joined)
            if reused and not self.lookup.is_tiny()
            else joined
        ).selectExpr(
            *payments.columns,
            f"{hit_expr} AS {self.compromise.hit_column}",
            f"if({hit_expr}, filter(_starts, start_date -> {self._covers()}), array()) AS {self.compromise.dates_column}",
        )

    def covered(self, payments: DataFrame) -> DataFrame:
        """Return one row per payment and distinct ``start_date`` of the incidents that cover it."""
        candidates = join_lookups(self._keyed(payments), self.lookup)
        return candidates.selectExpr(
            "explode(_starts) AS start_date", *payments.columns
        ).filter(self._covers())

    def _keyed(self, payments: DataFrame) -> DataFrame:
        return payments.withColumn(
            "_period", _date_bucket(_PAYMENT_DATE_EXPR, self.compromise)
        )

    def _covers(self) -> str:
        return f"datediff({_PAYMENT_DATE_EXPR}, start_date) BETWEEN 0 AND {self.compromise.days - 1}"


def _date_bucket(date_expr: str, compromise: CompromiseType) -> Column:
    return expr(f"floor(unix_date({date_expr}) / {compromise.days})")


def build_calendars(
    incidents: DataFrame, *compromises: CompromiseType
) -> list[Calendar]:
    """Build one calendar per compromise type, concurrently."""
    return run_concurrently(
        incidents.sparkSession,
        *(partial(Calendar.of, incidents, compromise) for compromise in compromises),
    )


def compute_incident_impact(payments: DataFrame, incidents: DataFrame) -> DataFrame:
    """Compute payment count, total amount and distinct counterpart count per ``kind``, ``entity_id`` and ``start_date``."""

    def aggregate_impact(calendar: Calendar) -> DataFrame:
        compromise = calendar.compromise
        # Union the reports as placeholder rows so that incidents without payments appear with zero totals.
        reports = incidents.select(compromise.id_column, "start_date").dropna()
        return (
            calendar.covered(payments)
            .unionByName(reports, allowMissingColumns=True)
            .groupBy(col(compromise.id_column).alias("entity_id"), "start_date")
            .agg(
                expr("count(tx_datetime) AS n_payments"),
                expr("coalesce(sum(tx_amount), 0D) AS total_amount"),
                expr(f"count(DISTINCT {compromise.counterpart}) AS n_counterparts"),
            )
            .select(lit(compromise.kind).alias("kind"), "*")
        )

    return reduce(
        DataFrame.unionAll,
        map(
            aggregate_impact,
            build_calendars(incidents, TERMINAL_COMPROMISE, CUSTOMER_COMPROMISE),
        ),
    )


def sample_incidents(
    customers: DataFrame,
    terminals: DataFrame,
    first_day: date,
    last_day: date,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample newly compromised terminals and customers for each day, for labelling when no reports exist.

    Returns ``start_date``, ``kind``, ``slot``, ``entity_id`` and the exclusive ``end_date``.
    """

    def sample_entities(compromise: CompromiseType, entities: DataFrame) -> DataFrame:
        sampled = sample_per_day(
            entities,
            compromise.id_column,
            first_day,
            last_day,
            compromise.drawn_per_day,
            seed,
        )
        end_date_expr = f"date_add(start_date, {compromise.days}) AS end_date"
        return sampled.selectExpr(
            "start_date",
            f"'{compromise.kind}' AS kind",
            "slot",
            "entity_id",
            end_date_expr,
        )

    samplers = partial(sample_entities, TERMINAL_COMPROMISE, terminals), partial(
        sample_entities, CUSTOMER_COMPROMISE, customers
    )
    return reduce(
        DataFrame.unionAll, run_concurrently(customers.sparkSession, *samplers)
    )


def to_incident_reports(sampled_incidents: DataFrame) -> DataFrame:
    """Convert sampled incidents to the incident table schema."""
    ids = (
        f"CASE WHEN kind = '{c.kind}' THEN entity_id END AS {c.id_column}"
        for c in (TERMINAL_COMPROMISE, CUSTOMER_COMPROMISE)
    )
    return sampled_incidents.selectExpr("start_date", *ids)
