"""Storage interface for loading keyed tables."""

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from courtside.operators.cleaning import align_to
from courtside.operators.key_filter import KeyFilter
from courtside.operators.keys import (
    ForeignKey,
    TableSpec,
    enforce_keys,
    enforce_keys_by_parent,
    join_parent,
    drop_existing_keys,
)
from courtside.operators.sequences import find_hot_keys
from courtside.scratch import removed_afterwards

log = logging.getLogger(__name__)


class Store(ABC):
    """A set of keyed tables. Each table has one writer at a time."""

    spark: SparkSession

    # Whether different tables can be created and written concurrently without blocking each other.
    concurrent_writes = True

    @abstractmethod
    def has_table(self, spec: TableSpec) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def create_table(self, spec: TableSpec, schema: StructType) -> None:
        """Create a table that does not exist yet."""

    @abstractmethod
    def read(self, spec: TableSpec) -> DataFrame:
        """Return the table's current rows."""

    def layout(self, spec: TableSpec) -> StructType:
        """Return the schema of an existing table."""
        return self.read(spec).schema

    @abstractmethod
    def append(self, spec: TableSpec, df: DataFrame) -> int:
        """Append rows that match the table's schema, without validation, and return the row count."""

    def insert(self, spec: TableSpec, df: DataFrame) -> int:
        """Insert rows without checking keys. The first insert creates the table; later ones are aligned to its schema."""
        if self.has_table(spec):
            df = align_to(df, self.layout(spec))
        else:
            self.create_table(spec, df.schema)
        inserted_count = self.append(spec, df)
        log.info("Stored %d new rows in %s", inserted_count, spec.name)
        return inserted_count

    def append_new(
        self, spec: TableSpec, incoming_df: DataFrame, *, keys_first: bool = False
    ) -> int:
        """Insert the earliest row with valid foreign keys for each new key, and return the number of rows inserted.

        Existing rows are never updated, so the call is idempotent, and retrying an interrupted call inserts only
        the missing rows. Use ``keys_first`` when most of the batch may already be stored; see
        :func:`courtside.operators.keys.enforce_keys_by_parent`.
        """
        with removed_afterwards(self.spark):
            return self.insert(
                spec, self.new_rows(spec, incoming_df, keys_first=keys_first)
            )

    def new_rows(
        self, spec: TableSpec, incoming_df: DataFrame, *, keys_first: bool = False
    ) -> DataFrame:
        """Return the rows that :meth:`append_new` would currently insert."""
        parents = {
            parent: self.read(parent)
            for parent in {fk.parent for fk in spec.checked_keys}
        }
        existing_df = self.read(spec) if self.has_table(spec) else None
        # Tables without parents are small, so scanning all their keys is cheaper than reading the batch twice.
        if existing_df is not None and parents:
            key_filter = self._keys_at_hand(spec, incoming_df)
            existing_df = key_filter.likely(existing_df)
            # The filter's keys are already joined to these parents and have all the parent columns needed.
            parents |= {
                fk.parent: key_filter.keys for fk in _get_leading_foreign_keys(spec)
            }
        if _get_leading_foreign_keys(spec):
            hot_keys = find_hot_keys(incoming_df, spec.key[0])
            return enforce_keys_by_parent(
                incoming_df,
                spec,
                parents.get,
                existing_df,
                hot_keys,
                keys_first=keys_first,
            )
        return enforce_keys(incoming_df, spec, parents.get, existing_df)

    def append_clean(
        self, spec: TableSpec, df: DataFrame, incoming_df: DataFrame | None = None
    ) -> int:
        """Like :meth:`append_new`, for rows that are already deduplicated by key and have valid foreign keys.

        Pass their source batch as ``incoming_df`` if it may be much smaller than the table, to narrow the scan.
        """
        with removed_afterwards(self.spark):
            if self.has_table(spec):
                existing_df = (
                    self.read(spec)
                    if incoming_df is None
                    else self.read_near(spec, incoming_df)
                )
                df = drop_existing_keys(df, spec, existing_df)
            return self.insert(spec, df)

    def read_near(self, spec: TableSpec, incoming_df: DataFrame) -> DataFrame:
        """Read the stored rows in the ranges of the batch's first key column, a superset of those matching its keys.

        Columns determined by that column, such as a game's season and date, narrow the scan further.
        """
        return self._keys_at_hand(spec, incoming_df).nearby(self.read(spec))

    def _keys_at_hand(self, spec: TableSpec, incoming_df: DataFrame) -> KeyFilter:
        key_filter = KeyFilter(incoming_df.select(spec.key[0]))
        for fk in _get_leading_foreign_keys(spec):
            parent_df = self.read(fk.parent).where(
                key_filter.covers(fk.column, fk.parent.key[0])
            )
            key_filter = KeyFilter(join_parent(key_filter.keys, fk, parent_df))
        return key_filter


def _get_leading_foreign_keys(spec: TableSpec) -> list[ForeignKey]:
    """Return the foreign keys on the first key column that inherit columns from their parent table."""
    return [fk for fk in spec.checked_keys if fk.column == spec.key[0] and fk.inherits]
