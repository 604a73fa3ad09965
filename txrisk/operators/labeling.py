"""Labelling payments according to three fraud scenarios.

1. The amount is above a limit.
2. The terminal is compromised.
3. The customer is compromised and the payment is sampled as fraudulent; its amount is inflated.

If several apply, the highest-numbered scenario takes precedence.
"""

from dataclasses import dataclass
from datetime import date, timedelta
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size, try_element_at, when

from txrisk.functions.constants import constant_map
from txrisk.functions.draws import DEFAULT_SEED, random_sort_key
from txrisk.operators.incidents import (
    CUSTOMER_COMPROMISE,
    TERMINAL_COMPROMISE,
    Calendar,
    CompromiseType,
    build_calendars,
)
from txrisk.operators.ordering import add_row_numbers
from txrisk.operators.sampling import compute_sampling_cutoffs


class IncidentCalendars(NamedTuple):
    """Indexed incident reports for terminal and customer compromises."""

    terminals: Calendar
    customers: Calendar

    def fit_in_memory(self) -> bool:
        """Return whether both calendars will be broadcast, so that labelling avoids a shuffle."""
        return all(calendar.lookup.fits_in_memory() for calendar in self)


@dataclass(frozen=True)
class FraudRules:
    """Parameters of the fraud scenarios."""

    amount_limit: float = 220.0
    terminal: CompromiseType = TERMINAL_COMPROMISE
    customer: CompromiseType = CUSTOMER_COMPROMISE
    stolen_share: Fraction = Fraction(1, 3)
    inflation: float = 5.0

    def calendars(self, incidents: DataFrame) -> IncidentCalendars:
        """Index the incident reports using the configured compromise durations."""
        return IncidentCalendars(
            *build_calendars(incidents, self.terminal, self.customer)
        )

    def in_force(
        self, incidents: DataFrame, first_day: date, last_day: date
    ) -> DataFrame:
        """Filter to incidents that may overlap the date range, so the result stays small as the history grows."""
        max_lookback = timedelta(max(self.terminal.days, self.customer.days) - 1)
        return incidents.filter(
            col("start_date").between(first_day - max_lookback, last_day)
        )


DEFAULT_RULES = FraudRules()


def flag_over_limit(
    payments: DataFrame, limit: float = DEFAULT_RULES.amount_limit
) -> DataFrame:
    """Add ``over_limit``, which is true if the amount is non-null and strictly above the limit."""
    return payments.withColumn(
        "over_limit", coalesce(col("tx_amount") > limit, lit(False))
    )


def label_by_rules(
    payments: DataFrame, terminal_calendar: Calendar, rules: FraudRules = DEFAULT_RULES
) -> DataFrame:
    """Label payments using scenarios 1 and 2, which are evaluated per row and therefore support streaming.

    Adds the rule flags ``over_limit`` and ``terminal_hit``, then ``tx_fraud`` and ``tx_fraud_scenario``.
    """
    flagged = terminal_calendar.match(
        flag_over_limit(payments, rules.amount_limit)
    ).drop("terminal_incidents")
    return flagged.selectExpr(
        "*",
        "int(over_limit OR terminal_hit) AS tx_fraud",
        "CASE WHEN terminal_hit THEN 2 WHEN over_limit THEN 1 ELSE 0 END AS tx_fraud_scenario",
    )


def label_transactions(
    transactions: DataFrame,
    calendars: IncidentCalendars,
    rules: FraudRules = DEFAULT_RULES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Label a batch using all three scenarios. ``transaction_id`` must be unique.

    Adds the columns of :func:`label_by_rules`, ``pick_dates`` (the incident start dates each payment was sampled for),
    and the columns of :func:`inflate_fraud_amounts`. The limit applies to the amount before inflation.
    """
    matched = calendars.customers.match(transactions, reused=True)
    with_pick_dates = matched.select(
        *transactions.columns,
        _sampled_incident_dates(matched.filter("customer_hit"), rules, seed),
    )
    return inflate_fraud_amounts(
        label_by_rules(with_pick_dates, calendars.terminals, rules), rules.inflation
    )


def label_payments(
    payments: DataFrame,
    calendars: IncidentCalendars,
    rules: FraudRules = DEFAULT_RULES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Label payments that have no transaction id, as in :func:`label_transactions`.

    Duplicate rows need distinct ids to be sampled separately. Only payments of compromised customers
    are assigned row numbers, so the remaining rows avoid a sort.
    """
    matched = calendars.customers.match(payments, reused=True)
    compromised = add_row_numbers(
        matched.filter("customer_hit"), payments.columns, "transaction_id"
    ).frame
    combined = compromised.unionByName(
        matched.filter("NOT customer_hit"), allowMissingColumns=True
    )
    with_pick_dates = combined.select(
        *payments.columns, _sampled_incident_dates(compromised, rules, seed)
    )
    return inflate_fraud_amounts(
        label_by_rules(with_pick_dates, calendars.terminals, rules), rules.inflation
    )


def _sampled_incident_dates(
    compromised: DataFrame, rules: FraudRules, seed: int
) -> Column:
    """Build the array of incident start dates for which a payment is sampled, stratifying by start date.

    Each payment gets one random sort key per start date. Only the cutoffs, one value per date, are computed
    across rows; each row then compares its own keys with them to determine whether it is sampled.
    """

    def make_sort_key(start_date: str | Column) -> Column:
        return random_sort_key(seed, "stolen", start_date, "transaction_id")

    candidates = compromised.selectExpr(
        "explode(customer_incidents) AS start_date", "transaction_id"
    )
    keys_df = candidates.select(
        "start_date", make_sort_key("start_date").alias("ticket")
    )
    cutoffs = constant_map(
        dict(
            compute_sampling_cutoffs(
                keys_df, "start_date", rules.stolen_share
            ).collect()
        ),
        "date",
        "bigint",
    )
    sampled_dates = F.filter(
        "customer_incidents",
        lambda day: make_sort_key(day) <= try_element_at(cutoffs, day),
    )
    return sampled_dates.alias("pick_dates")


def inflate_fraud_amounts(
    labelled: DataFrame, multiplier: float = DEFAULT_RULES.inflation
) -> DataFrame:
    """Label payments with non-empty ``pick_dates`` as scenario 3 and multiply their ``tx_amount`` once per date.

    Adds ``picks`` (the number of dates) and ``original_amount``.
    """
    times_sampled = size("pick_dates")
    return labelled.withColumns(
        {
            "picks": times_sampled,
            "original_amount": col("tx_amount"),
            "tx_amount": col("tx_amount") * F.pow(float(multiplier), times_sampled),
            "tx_fraud": when(times_sampled > 0, 1).otherwise(col("tx_fraud")),
            "tx_fraud_scenario": when(times_sampled > 0, 3).otherwise(
                col("tx_fraud_scenario")
            ),
        }
    )


def count_by_scenario(labelled: DataFrame) -> DataFrame:
    """Return one row of payment counts by first matching scenario and by final scenario label."""
    first_scenario_expr = (
        "CASE WHEN over_limit THEN 1 WHEN terminal_hit THEN 2 WHEN picks > 0 THEN 3 END"
    )
    return labelled.selectExpr(
        *(
            f"count_if({first_scenario_expr} = {scenario}) AS first_{scenario}"
            for scenario in (1, 2, 3)
        ),
        *(
            f"count_if(tx_fraud_scenario = {scenario}) AS final_{scenario}"
            for scenario in (1, 2, 3)
        ),
        "coalesce(sum(picks), 0) AS picks",
        "count_if(tx_fraud = 1) AS frauds",
    )
