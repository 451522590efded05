"""A persistent user feature table, updated incrementally from new shard files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, lit, when, xxhash64

from nextclick.config import DEFAULT_RULES, LogRules
from nextclick.functions.arrays import array_literal
from nextclick.operators.events import parse_events
from nextclick.operators.facts import (
    DISTINCT_COUNT_KINDS,
    SCALAR_KINDS,
    USER_KEY,
    is_kind,
    build_user_facts,
)
from nextclick.operators.features import scalar_names, compute_user_scalars
from nextclick.session import ROCKSDB_STATE_STORE_SETTINGS, default_settings
from nextclick.sources import files, shards
from nextclick.sources.keyed_table import KeyedTable
from nextclick.sources.output import OutputDirectory
from nextclick.streaming.live_table import keep_current
from nextclick.streaming.state import new_facts

logger = logging.getLogger(__name__)

_FACT_SCHEMA = (
    "dataset string, userid string, kind string, value string, "
    "n_rows bigint, first_logdate int, last_logdate int, from_shard boolean"
)
_LEDGER_SCHEMA = "shard string, n_bytes bigint, modified bigint, digest string"


class FeatureStore:
    """Per-user scalar features, backed by a journal of facts and a ledger of merged shards.

    A merge first writes its shards' facts to the journal. A streaming query then processes that
    entry and upserts the affected users. Its state store replaces a rescan of the historical log:
    repeat clicks on a product are deduplicated without reading earlier entries or user rows.
    The ledger is written last and commits the merge. A journal entry missing from the ledger
    belongs to an interrupted merge, which is completed before any new one.

    A user's ``status`` is ``unchanged`` until a shard adds history for them, and ``updated`` after
    that. Users who were not in the initial log always have the status ``inserted``.
    """

    def __init__(
        self,
        output: OutputDirectory,
        title_rules: DataFrame,
        rules: LogRules = DEFAULT_RULES,
    ) -> None:
        self._spark = spark = output.spark
        self._title_rules = title_rules
        self._rules = rules
        scalar_fields = [f"`{name}` bigint" for name in scalar_names(rules)]
        user_schema = ", ".join(["userid string", "status string", *scalar_fields])
        self._users = KeyedTable(
            spark, output.path("user_features"), user_schema, ["userid"]
        )
        self._journal = output.path("journal")
        self._ledger = KeyedTable(
            spark, output.path("merged_shards"), _LEDGER_SCHEMA, ["shard"]
        )

    def read(self) -> DataFrame:
        """Read the user feature table as of the last committed merge."""
        return self._users.read(before=self._next_version())

    def start_from(self, log: DataFrame) -> None:
        """Initialize the table from a log. Does nothing if it is already initialized."""
        if self._next_version() == 0:
            self._merge(log, self._ledger_rows([], {}), from_shard=False)

    def merge_new_shards(
        self, dataset_dir: str, shards_per_merge: int = 256
    ) -> list[str]:
        """Merge the shards in ``dataset_dir`` that are not in the ledger, and return their names.

        Shards are identified by name. A previously merged name with different content is rejected,
        because skipping it would lose rows and merging it might double-count some. Merged shards
        are re-read for this check only if their size or modification time has changed.
        """
        merged = self._finish_entry()
        pending, digests = self._new_shards(dataset_dir)
        for start in range(0, len(pending), shards_per_merge):
            shard_batch = pending[start : start + shards_per_merge]
            valid_rows = shards.filter_valid_rows(self._lines(dataset_dir, shard_batch))
            merged += self._merge(
                valid_rows, self._ledger_rows(shard_batch, digests), from_shard=True
            )
        return sorted(merged)

    def _new_shards(self, dataset_dir: str) -> tuple[list[Row], dict[str, str]]:
        """Return the shards that are not in the ledger, and content digests by shard name."""
        if not files.exists(self._spark, dataset_dir):
            return [], {}
        ledger = self._ledger.read()
        shard_listing = shards.list_shards(self._spark, dataset_dir)
        candidates = shard_listing.join(
            ledger, ["shard", "n_bytes", "modified"], "left_anti"
        )
        candidates = sorted(
            candidates.join(ledger.select("shard", "digest"), "shard", "left").collect()
        )
        if not candidates:
            return [], {}
        digest = F.sum(xxhash64("raw_line").cast("decimal(38)")).cast("string")
        digests = dict(
            self._lines(dataset_dir, candidates).groupBy("shard").agg(digest).collect()
        )
        changed = [
            row.shard
            for row in candidates
            if row.digest not in (None, digests[row.shard])
        ]
        if changed:
            raise ValueError(
                f"Other shards were merged under these names before: {changed}"
            )
        return [row for row in candidates if row.digest is None], digests

    def _lines(self, dataset_dir: str, shard_metadata: list[Row]) -> DataFrame:
        return shards.read_lines(
            self._spark, [f"{dataset_dir}/{row.entry}" for row in shard_metadata]
        )

    def _merge(
        self, log: DataFrame, ledger_rows: DataFrame, from_shard: bool
    ) -> list[str]:
        entry = self._entry(self._next_version())
        # Never overwrite a complete entry: it may already have been applied to the state store.
        if not files.is_complete(self._spark, entry.root):
            facts = self._facts_of(log).withColumn("from_shard", lit(from_shard))
            entry.write_table("facts", facts)
            entry.write_table("shards", ledger_rows)
            files.mark_complete(self._spark, entry.root)
        return self._finish_entry()

    def _finish_entry(self) -> list[str]:
        """Apply and commit the pending journal entry, if fully written, and return its shard names."""
        version = self._next_version()
        entry = self._entry(version)
        if not files.is_complete(self._spark, entry.root):
            return []

        def upsert_users(users: DataFrame, batch_id: int) -> None:
            self._users.upsert(users, version)

        with default_settings(self._spark, ROCKSDB_STATE_STORE_SETTINGS):
            live_table = keep_current(
                self._touched_users(), self._users, upsert_users, every=None
            )
        live_table.result()
        ledger_rows = entry.read_table("shards")
        self._ledger.upsert(ledger_rows, version)
        logger.info("merged journal entry %d", version)
        return [row.shard for row in ledger_rows.collect()]

    def _touched_users(self) -> DataFrame:
        """Stream updated user rows. With no per-trigger file limit, each entry is one micro-batch."""
        facts_glob = f"{files.escape_glob(self._journal)}/*/facts"
        facts = self._spark.readStream.schema(_FACT_SCHEMA).parquet(facts_glob)
        distinct_count_facts = facts.filter(is_kind(*DISTINCT_COUNT_KINDS))
        # Duplicate facts don't change the counts, but must still update the user's status.
        combined_facts = (
            facts.filter(~is_kind(*DISTINCT_COUNT_KINDS))
            .unionByName(new_facts(distinct_count_facts), allowMissingColumns=True)
            .unionByName(
                distinct_count_facts.select(*USER_KEY, "from_shard"),
                allowMissingColumns=True,
            )
        )
        status = (
            when(bool_and("from_shard"), "inserted")
            .when(bool_or("from_shard"), "updated")
            .otherwise("unchanged")
        )
        return compute_user_scalars(
            combined_facts, self._title_rules, self._rules, [status.alias("status")]
        )

    def _entry(self, version: int) -> OutputDirectory:
        return OutputDirectory(self._spark, f"{self._journal}/{version:012d}")

    def _next_version(self) -> int:
        last_version = self._ledger.last_version()
        return 0 if last_version is None else last_version + 1

    def _facts_of(self, log: DataFrame) -> DataFrame:
        """Build user facts, treating all rows as one dataset regardless of source directory."""
        events = parse_events(log.withColumn("dataset", lit("train")), self._rules)
        return build_user_facts(events, SCALAR_KINDS)

    def _ledger_rows(
        self, shard_metadata: list[Row], digests: dict[str, str]
    ) -> DataFrame:
        records = [
            row.asDict() | {"digest": digests[row.shard]} for row in shard_metadata
        ]
        return self._spark.tvf.inline(
            array_literal(records, f"struct<{_LEDGER_SCHEMA}>")
        )
