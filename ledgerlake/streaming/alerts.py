"""Alerts on new invoices. These jobs use no watermark, so late-arriving invoices are never dropped."""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    struct,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from ledgerlake.functions.dates import (
    interval_literal,
    timedelta_to_micros,
    period_start_micros,
)
from ledgerlake.functions.money import amount_total
from ledgerlake.operators.change_log import (
    extract_valid_changes,
    extract_timestamped_inserts,
)
from ledgerlake.operators.messages import INSERT
from ledgerlake.operators.parties import filter_distinct_parties
from ledgerlake.operators.portal import portal_entries
from ledgerlake.schemas import AMOUNT, COUNT, DATE, ID, TIME, TOTAL, schema
from ledgerlake.sources.appended import AppendOnlyTable
from ledgerlake.sources.keyed import KeyedTable
from ledgerlake.sources.sorted import KeySet, get_or_create_sorted_table
from ledgerlake.sources.tables import overwrite_date_partitions
from ledgerlake.streaming.job import StreamJob, upsert_batch
from ledgerlake.workspace import ScratchTable

VELOCITY_ALERTS = schema(
    issuer_id=ID, window_start=TIME, invoice_count=COUNT, total_amount=TOTAL
)
FIRST_TRADES = schema(
    issuer_id=ID, receiver_id=ID, invoice_id=ID, amount_usd=AMOUNT, committed_at=TIME
)
ACCOUNT_CHANGE_ALERTS = schema(
    invoice_id=ID,
    activity_id=ID,
    issuer_id=ID,
    amount_usd=AMOUNT,
    committed_at=TIME,
    changed_at=TIME,
)

_PAIR_KEYS = ["issuer_id", "receiver_id"]
_FLAGGED = schema(issuer_id=ID, receiver_id=ID, flagged_id=ID)


class VelocityAlerts(StreamJob):
    """Emit one alert per issuer and sliding window with at least ``threshold`` new invoices.

    ``root/alerts`` is a plain Parquet table partitioned by ``day``. Each batch overwrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        threshold: int = 5,
        length: str = "10 minutes",
        slide: str = "5 minutes",
    ):
        super().__init__(spark, root)
        self._threshold = threshold
        self._window = window("committed_at", length, slide)
        alert_keys = ["day", "issuer_id", "window_start"]
        self.table = KeyedTable(
            spark, f"{root}/state/alerts", schema(VELOCITY_ALERTS, day=DATE), alert_keys
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        alerts = (
            extract_timestamped_inserts(messages)
            .groupBy("issuer_id", self._window)
            .agg(
                count("*").alias("invoice_count"), amount_total().alias("total_amount")
            )
            .filter(col("invoice_count") >= self._threshold)
            .withColumn("window_start", col("window.start"))
            .withColumn("day", col("window_start").cast(DATE))
        )
        return alerts.writeStream.outputMode("update").foreachBatch(self._publish)

    def read(self) -> DataFrame:
        return self.table.read().drop("day")

    def _publish(self, alerts: DataFrame, batch_id: int) -> None:
        observation = Observation()
        upsert_batch(
            self.table,
            alerts.observe(
                observation, collect_set(col("day").cast("string")).alias("days")
            ),
            batch_id,
        )
        overwrite_date_partitions(
            self.table.read(), f"{self.root}/alerts", "day", observation.get["days"]
        )


class FirstTrades(StreamJob):
    """Flag the first invoice for each issuer-receiver pair that does not appear in ``past_invoices``.

    The state holds each pair's minimum LSN, so redeliveries have no effect, and an earlier invoice that
    arrives late replaces the flag. Flags are appended to the plain Parquet table ``root/flags``.
    """

    def __init__(self, root: str, past_invoices: DataFrame):
        super().__init__(past_invoices.sparkSession, root)
        self._known = get_or_create_sorted_table(
            filter_distinct_parties(past_invoices).select(*_PAIR_KEYS).distinct(),
            *_PAIR_KEYS,
        )
        self._flagged = KeyedTable(
            self.spark, f"{root}/state/flagged", _FLAGGED, _PAIR_KEYS
        )
        self.table = AppendOnlyTable(
            self.spark, f"{root}/flags", FIRST_TRADES, _PAIR_KEYS
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        inserts = filter_distinct_parties(
            extract_valid_changes(messages).filter(col("op") == INSERT)
        )
        first_trade_agg = F.min(
            struct("lsn", "invoice_id", "amount_usd", "committed_at")
        ).alias("first")
        first_trades = (
            inserts.groupBy(*_PAIR_KEYS)
            .agg(first_trade_agg)
            .select(*_PAIR_KEYS, "first.*")
        )
        return first_trades.writeStream.outputMode("update").foreachBatch(
            self._staged(self._flag)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _flag(self, first_trades: DataFrame, batch_id: int) -> None:
        pairs = KeySet(first_trades.select(*_PAIR_KEYS))
        flagged_id = col("flagged_id")
        new_pair_trades = first_trades.join(
            self._known.read(pairs), _PAIR_KEYS, "left_anti"
        )
        joined_df = new_pair_trades.join(
            self._flagged.read(before=batch_id, matching=pairs), _PAIR_KEYS, "left"
        )
        changed_df = joined_df.filter(~flagged_id.eqNullSafe(col("invoice_id")))
        with ScratchTable(changed_df, "flags", superseding=count(flagged_id)) as flags:
            if flags["superseding"]:
                self.table.retract(
                    flags.rows.filter(flagged_id.isNotNull()).select(*_PAIR_KEYS),
                    before=batch_id,
                )
            self.table.append(flags.rows, batch_id)
            self._flagged.merge(
                flags.rows.withColumn("flagged_id", col("invoice_id")), batch_id
            )


class AccountChangeAlerts(StreamJob):
    """Join each new invoice to bank account changes that its issuer made shortly before it.

    ``activity`` is a second stream with the portal's activity log. Joining on the issuer alone would skew a
    high-volume issuer into one task and compare its whole history, so the join key also includes the day and
    a salt. Account changes are rare, so they are replicated for every day and salt that they can match.
    """

    def __init__(
        self,
        root: str,
        activity: DataFrame,
        lookback: timedelta = timedelta(hours=72),
        num_salts: int = 16,
    ):
        super().__init__(activity.sparkSession, root)
        self._activity = activity
        self._within = lookback
        self._salts = num_salts
        self.table = AppendOnlyTable(
            self.spark,
            f"{root}/alerts",
            ACCOUNT_CHANGE_ALERTS,
            ["invoice_id", "activity_id"],
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        day = timedelta(days=1)
        salt = pmod(F.hash("invoice_id"), lit(self._salts)).alias("salt")
        invoices = extract_timestamped_inserts(messages).select(
            "*", period_start_micros("committed_at", day).alias("day"), salt
        )
        day_offsets = lit(
            [timedelta_to_micros(n * day) for n in range(ceil(self._within / day) + 1)]
        )
        account_changes = (
            portal_entries(self._activity)
            .filter(col("type") == "bank_account_changed")
            .select(
                "activity_id",
                col("business_id").alias("issuer_id"),
                col("logged_at").alias("changed_at"),
            )
            .dropDuplicates(["activity_id"])
            .withColumn("day", explode(day_offsets))
            .withColumn("day", period_start_micros("changed_at", day) + col("day"))
            .withColumn("salt", explode(lit(list(range(self._salts)))))
        )
        changed_at = col("changed_at")
        alerts = invoices.join(account_changes, ["issuer_id", "day", "salt"]).filter(
            col("committed_at").between(
                changed_at, changed_at + interval_literal(self._within)
            )
        )
        return alerts.select(*ACCOUNT_CHANGE_ALERTS.names).writeStream.foreachBatch(
            self._staged(self.table.append)
        )

    def read(self) -> DataFrame:
        return self.table.read()
