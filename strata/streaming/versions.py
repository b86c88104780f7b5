"""The payment and VIP history kept member by member, as payments land.

Spark holds each member's state: its paying days, each with the day's total and greatest tier
level. New payments change that state, and only the versions that differ afterwards leave it: the
day's own, those of later days (their running totals move) and the one before a new day (it now ends
there). No stored payment is read again, also for lines that land late.

A state is fetched and stored on its own, which takes far longer than the work on one member. So
members are dealt into a fixed number of groups, whose states are kept together.

Before the shuffle each task adds up the payments of a member, day and tier level that it holds, so a
member with a large share of all lines sends few rows to the task that holds its state.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from strata.functions import OPEN_END, TOTAL_TYPE, amount, day_to_date
from strata.operators.cleanse import PAYMENTS, cleanse
from strata.operators.profile import tiers_dimension
from strata.sources.buckets import BucketedTable

MEMBER = ["uid", "website"]
PAID = "uid int, website string, start_time string, vip_level string, paid decimal(20,4)"
VERSION = "uid int, paymoney decimal(20,4), vip_level string, start_time string, end_time string, website string"
STATE = "days array<struct<uid: int, website: string, start_time: string, paid: decimal(20,4), vip_level: string>>"
# Groups that members are dealt into by default: some ten members each in a table of a million.
GROUPS = 1 << 16

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

Days = dict[str, tuple[Decimal, str | None]]


def add_payments(days: Days, paid: Iterable[tuple[str, Decimal | None, str | None]]) -> Days:
    """The paying days after further (day, amount, tier level); an unreadable amount counts 0."""
    days = dict(days)
    for day, money, level in paid:
        total, greatest = days.get(day, (Decimal(0), None))
        levels = [known for known in (greatest, level) if known is not None]
        days[day] = total + (money or 0), max(levels, default=None)
    return days


def versions(days: Days) -> list[tuple[str, str, Decimal, str | None]]:
    """(start, end, running total, level) of each paying day, in order."""
    starts, total, out = sorted(days), Decimal(0), []
    for start, end in zip(starts, [*starts[1:], OPEN_END]):
        total += days[start][0]
        out.append((start, end, total, days[start][1]))
    return out


class MemberVersions(StatefulProcessor):
    """Returns the versions that new payments add or change, for the members of one group."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.days = handle.getValueState("days", STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        stored = self.days.get()
        members: dict[tuple[int | None, str | None], Days] = {}
        for uid, website, day, paid, level in stored[0] if stored else ():
            members.setdefault((uid, website), {})[day] = paid, level
        landed = defaultdict(list)
        for r in rows:
            landed[r.uid, r.website].append((r.start_time, r.paid, r.vip_level))
        before = {member: members.get(member, {}) for member in landed}
        members |= {member: add_payments(before[member], paid) for member, paid in landed.items()}
        self.days.update(([(*member, day, *days[day]) for member, days in members.items() for day in sorted(days)],))
        for member in landed:
            known = set(versions(before[member]))
            for version in versions(members[member]):
                if version not in known:
                    start, end, total, level = version
                    yield Row(uid=member[0], paymoney=total, vip_level=level, start_time=start, end_time=end, website=member[1])

    def close(self) -> None:
        pass


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per member, day and tier level of each batch."""
    for batch in batches:
        groups = pa.Table.from_batches([batch]).group_by(batch.schema.names[:-1]).aggregate([("paid", "sum")])
        columns = [groups[name] for name in batch.schema.names[:-1]]
        yield from pa.table([*columns, groups["paid_sum"].cast(batch.schema.field("paid").type)], batch.schema.names).to_batches()


def changed_versions(lines: DataFrame, tiers: DataFrame, groups: int = GROUPS) -> DataFrame:
    """From a stream of raw payment lines, the history versions that each micro-batch adds or changes.

    Only payments whose tier is known on their website count. A version replaces the one of the same
    member and start.
    """
    tier = tiers_dimension(tiers).select("vip_id", "website", "vip_level")
    paid = cleanse(lines, PAYMENTS).join(tier, ["vip_id", "website"]).select(
        *MEMBER, day_to_date(F.col("time")).alias("start_time"), "vip_level",
        amount(F.col("paymoney")).cast(TOTAL_TYPE).alias("paid"),
    )
    group = F.pmod(F.xxhash64(*MEMBER), F.lit(groups)).alias("group")
    return paid.mapInArrow(_add_up, PAID).select(group, "*").groupBy("group").transformWithState(MemberVersions(), VERSION, "Update", "None")


@contextmanager
def _state_in_rocksdb(spark: SparkSession) -> Iterator[None]:
    """State of this kind needs the RocksDB store; a stream takes the setting along when it starts."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)


def member_history_stream(lines: DataFrame, tiers: DataFrame, history: BucketedTable, checkpoint: str, groups: int = GROUPS) -> StreamingQuery:
    """Bring `history` up to date with all payment lines that have landed.

    Each micro-batch rewrites only the buckets of the members whose versions changed, in one commit.
    Versions are whole values, so a micro-batch that is repeated after a failure changes nothing.
    The tier snapshot applies to payments that land from now on; stored versions keep their level.
    `groups`: how many groups the members' states are kept in; a checkpoint stays with its number.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            history.upsert(batch, [*MEMBER, "start_time"])
        finally:
            batch.unpersist()

    writer = changed_versions(lines, tiers, groups).writeStream.outputMode("update").foreachBatch(apply)
    with _state_in_rocksdb(lines.sparkSession):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
