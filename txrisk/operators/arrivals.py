"""Select feed payments for an incremental load, identify excluded ones and summarise late arrivals."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from txrisk.functions.times import midnight, payment_date

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class LoadWindow:
    """The date range of a load: after the store's watermark ``mark``, up to and including ``as_of``."""

    mark: date
    as_of: date

    @classmethod
    def following(cls, watermark: date | None, as_of: date) -> "LoadWindow":
        """Create the window after a store's watermark. Without a watermark, it covers only the as-of date."""
        return cls(watermark or as_of - ONE_DAY, as_of)

    @property
    def start(self) -> date:
        """The first date in the window. The load measures second and day offsets from its midnight."""
        return self.mark + ONE_DAY

    @property
    def days(self) -> int:
        """The number of pending dates."""
        return max((self.as_of - self.mark).days, 0)

    def pending(self, feed: DataFrame) -> DataFrame:
        """Return the payments dated within the window."""
        payment_time = col("tx_datetime")
        return feed.filter(
            (payment_time >= midnight(self.start))
            & (payment_time < midnight(self.as_of + ONE_DAY))
        )

    def set_aside(self, feed: DataFrame) -> DataFrame:
        """Return the payments excluded from the window, with a ``reason``: 'undated', 'too_late' or 'future'."""
        payment_time = col("tx_datetime")
        reason = (
            when(payment_time.isNull(), "undated")
            .when(payment_time < midnight(self.start), "too_late")
            .when(payment_time >= midnight(self.as_of + ONE_DAY), "future")
        )
        return feed.withColumn("reason", reason).filter("reason IS NOT NULL")


def filter_received_between(
    feed: DataFrame, after: date | None = None, until: date | None = None
) -> DataFrame:
    """Return the payments received between the dates ``after`` (exclusive) and ``until`` (inclusive)."""
    if after:
        feed = feed.filter(col("received_at") >= midnight(after + ONE_DAY))
    if until:
        feed = feed.filter(col("received_at") < midnight(until + ONE_DAY))
    return feed


def summarise_lateness_by_arrival(feed: DataFrame) -> DataFrame:
    """Count on-time, late, future-dated and undated payments per arrival date, with the amount and dates to backfill."""
    daily_totals_df = feed.groupBy(
        expr("CAST(received_at AS date) AS received_date"), payment_date().alias("paid")
    ).agg(expr("count(*) AS n"), expr("sum(tx_amount) AS amount"))
    return daily_totals_df.groupBy("received_date").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(if(paid = received_date, n, 0)) AS n_on_time"),
        expr("sum(if(paid < received_date, n, 0)) AS n_late"),
        expr("sum(if(paid > received_date, n, 0)) AS n_future"),
        expr("sum(if(paid IS NULL, n, 0)) AS n_undated"),
        expr(
            "coalesce(sum(amount) FILTER (WHERE paid < received_date), 0D) AS late_amount"
        ),
        expr("count_if(paid < received_date) AS late_dates"),
    )


def count_rows_per_date(transactions: DataFrame) -> DataFrame:
    """Return the row count ``n_rows`` for each ``tx_date``, along with the table's ``total_rows``."""
    counts_df = transactions.groupBy("tx_date").agg(expr("count(*) AS n_rows"))
    return counts_df.withColumn("total_rows", counts_df.agg(F.sum("n_rows")).scalar())
