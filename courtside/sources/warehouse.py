"""A database of Parquet tables in a directory, optionally registered in the Spark catalog.

An append adds files to its partitions. A merge is copy-on-write: it writes a new version of each affected partition,
and readers use each partition's latest version. A read is therefore always a plain scan of the current rows, and a
crash at any point destroys no data. Files are sorted by key, so range predicates can skip most of them.
"""

import re
import secrets
import uuid
from collections.abc import Collection, Mapping
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.functions.columns import quoted
from courtside.operators.cleaning import align_to
from courtside.operators.joins import sparse_lookup
from courtside.operators.key_filter import KeyFilter
from courtside.operators.keys import TableSpec
from courtside.scratch import (
    resolve_hadoop_path,
    materialize_with_metrics,
    removed_afterwards,
    new_scratch_path,
)
from courtside.sizing import bounded_tasks, get_path_bytes
from courtside.sources.store import Store

VERSION_COLUMN = "table_version"
DELETED_COLUMN = "is_deleted"

# The values of a table's partition columns, which are integers and never null.
Partition = tuple[int, ...]

# Hadoop commits every finished task that it finds under this attempt ID, including those left behind by a killed
# job. A unique ID per write avoids committing those orphaned files and duplicating their rows.
_COMMIT_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 4_096}


class Database(Store):
    """Tables stored under ``location``, one subdirectory each. The location must be accessible to every executor."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._schemas: dict[str, StructType] = {}
        self._own_versions: dict[tuple[str, Partition], list] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Database":
        """Create an empty database whose files are deleted when the application exits."""
        return cls(spark, new_scratch_path(spark, "database"))

    def has_table(self, spec: TableSpec) -> bool:
        if (
            spec.name not in self._schemas
            and (schema := self._stored_schema(spec)) is not None
        ):
            self.create_table(spec, schema)
        return spec.name in self._schemas

    def create_table(self, spec: TableSpec, schema: StructType) -> None:
        file_system, table_dir = resolve_hadoop_path(
            self.spark.sparkContext, self._folder(spec)
        )
        file_system.mkdirs(table_dir)
        data_fields = [field for field in schema if field.name not in spec.partition_by]
        self._schemas[spec.name] = StructType(
            [*data_fields, *(schema[name] for name in spec.partition_by)]
        )

    def layout(self, spec: TableSpec) -> StructType:
        if not self.has_table(spec):
            raise LookupError(
                f"There is no table {spec.name} in {self.location}; load it first."
            )
        return self._schemas[spec.name]

    def read(self, spec: TableSpec) -> DataFrame:
        """Return a snapshot of the table. Later appends and the next merge are not visible in the returned DataFrame."""
        reader = self.spark.read.schema(self.layout(spec)).option(
            "basePath", self._folder(spec)
        )
        current_paths = [
            f"{self._folder(spec)}/{_partition_path(spec, *item)}"
            for item in self._versions(spec).items()
        ]
        return reader.parquet(*current_paths or [self._folder(spec)]).drop(
            VERSION_COLUMN
        )

    def append(self, spec: TableSpec, df: DataFrame) -> int:
        return _write(spec, df, self._folder(spec), self._versions(spec))

    def merge(self, spec: TableSpec, changes: DataFrame) -> int:
        """Upsert whole rows from ``changes``, one per key, and delete those whose ``DELETED_COLUMN`` is true.

        A change applies within its row's partition. Merges are idempotent, and a retry completes an interrupted one.
        """
        if not self.has_table(spec):
            self.create_table(spec, changes.drop(DELETED_COLUMN).schema)
        merge_key = _change_key(spec)
        partitions = F.collect_set(F.array(*spec.partition_by).cast("array<long>"))
        with removed_afterwards(self.spark), bounded_tasks(
            self.spark, get_path_bytes(self.spark, self._folder(spec))
        ):
            changes, metrics = materialize_with_metrics(
                changes, "changes", rows=F.count("*"), partitions=partitions
            )
            if affected := [tuple(partition) for partition in metrics["partitions"]]:
                existing_df = self.read(spec).where(
                    " OR ".join(
                        _partition_predicate(spec, partition) for partition in affected
                    )
                )
                unchanged_df = sparse_lookup(
                    existing_df,
                    changes.select(*merge_key),
                    merge_key,
                    "left_anti",
                    count=metrics["rows"],
                    match_nulls=True,
                )
                upserts_df = (
                    changes.where(~F.col(DELETED_COLUMN))
                    if DELETED_COLUMN in changes.columns
                    else changes
                )
                self._rewrite(
                    spec,
                    affected,
                    unchanged_df.union(align_to(upserts_df, existing_df.schema)),
                )
        return metrics["rows"]

    def replace_among(
        self, spec: TableSpec, key_filter: KeyFilter | None, df: DataFrame
    ) -> int:
        """Replace all rows matching ``key_filter`` with ``df`` and return the number of rows changed.

        A filter of ``None`` replaces the entire table. Only partitions that differ are rewritten, so repeating the
        call is a no-op.
        """
        if not self.has_table(spec):
            return self.insert(spec, df)
        merge_key = _change_key(spec)
        values = F.struct(
            *(quoted(name) for name in df.columns if name not in merge_key)
        )
        existing_df = (
            self.read(spec) if key_filter is None else key_filter.apply(self.read(spec))
        )
        changes = (
            existing_df.select(*merge_key, values.alias("_old"))
            .unionByName(
                df.select(*merge_key, values.alias("_new")), allowMissingColumns=True
            )
            .groupBy(*merge_key)
            .agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
            .where("NOT _old <=> _new")
            .select(*merge_key, "_new.*", F.isnull("_new").alias(DELETED_COLUMN))
        )
        return self.merge(spec, changes)

    def upsert(self, spec: TableSpec, df: DataFrame) -> int:
        """Upsert ``df``, which must have one row per key, and return the number of rows inserted or changed."""
        return self.replace_among(
            spec, KeyFilter(df.select(*spec.key)) if self.has_table(spec) else None, df
        )

    def compact(self, spec: TableSpec) -> None:
        """Compact the small files left by repeated appends into fewer files, each with its own key range."""
        self._rewrite(
            spec,
            self._versions(spec),
            self.read(spec).repartitionByRange(*spec.partition_by, *spec.order),
        )

    def _rewrite(
        self, spec: TableSpec, partitions: Collection[Partition], df: DataFrame
    ) -> None:
        """Write new partition versions to a staging directory, then commit each with a single rename."""
        current_versions = self._versions(spec)
        staging_dir = f"{self._folder(spec)}/_staging-{uuid.uuid4().hex}"
        next_versions = {
            partition: current_versions.get(partition, 0) + 1
            for partition in partitions
        }
        file_system, staging_path = resolve_hadoop_path(
            self.spark.sparkContext, staging_dir
        )
        try:
            _write(spec, df, staging_dir, next_versions)
            for partition, version in next_versions.items():
                self._install(spec, partition, version, staging_dir)
        finally:
            file_system.delete(staging_path, True)

    def _install(
        self, spec: TableSpec, partition: Partition, version: int, staging_dir: str
    ) -> None:
        context = self.spark.sparkContext
        subdir = _partition_path(spec, partition, version)
        file_system, staged_path = resolve_hadoop_path(
            context, f"{staging_dir}/{subdir}"
        )
        _, target_path = resolve_hadoop_path(context, f"{self._folder(spec)}/{subdir}")
        # A partition whose rows were all deleted gets an empty version.
        file_system.mkdirs(staged_path)
        if not (
            file_system.mkdirs(target_path.getParent())
            and file_system.rename(staged_path, target_path)
        ):
            raise OSError(f"Could not move {subdir} into {self._folder(spec)}.")
        # Retain the previous version for active readers. Versions written by other runs are never deleted.
        version_paths = self._own_versions.setdefault((spec.name, partition), [])
        version_paths.append(target_path)
        if len(version_paths) > 2:
            file_system.delete(version_paths.pop(0), True)

    def _folder(self, spec: TableSpec) -> str:
        return f"{self.location}/{spec.name}"

    def _versions(self, spec: TableSpec) -> dict[Partition, int]:
        """Return the latest version of each partition."""
        depth = len(spec.partition_by) + 1
        file_system, pattern = resolve_hadoop_path(
            self.spark.sparkContext, self._folder(spec) + "/*=*" * depth
        )
        paths = (
            status.getPath().toString() for status in file_system.globStatus(pattern)
        )
        partition_versions = sorted(
            tuple(map(int, re.findall(r"=(-?\d+)", path)[-depth:])) for path in paths
        )
        return {entry[:-1]: entry[-1] for entry in partition_versions}

    def _stored_schema(self, spec: TableSpec) -> StructType | None:
        """Return the schema of a table written by an earlier application, or ``None`` if it has no data files."""
        if not self._versions(spec):
            return None
        try:
            df = self.spark.read.parquet(self._folder(spec)).drop(VERSION_COLUMN)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None
        return df.withColumns(
            {name: F.col(name).cast("long") for name in spec.partition_by}
        ).schema


class CatalogDatabase(Database):
    """A database registered as ``name`` in the Spark catalog. Created if missing, by default in the warehouse directory.

    Querying a table by name always returns its current rows. Tables in the directory that are missing from the
    catalog are registered on first use, so separate runs can share a database even without a metastore.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        if location is None:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(name)}")
        else:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION :folder",
                {"folder": location},
            )
        super().__init__(spark, unquote(spark.catalog.getDatabase(name).locationUri))
        self.name = name
        self._announced: set[str] = set()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "CatalogDatabase":
        return cls(
            spark, f"courtside_{uuid.uuid4().hex}", new_scratch_path(spark, "database")
        )

    def create_table(self, spec: TableSpec, schema: StructType) -> None:
        super().create_table(spec, schema)
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        partition_ddl = (
            f"PARTITIONED BY ({', '.join(map(quoted, spec.partition_by))})"
            if spec.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._identifier(spec)} ({columns_ddl}) USING parquet {partition_ddl} LOCATION :at",
            {"at": self._folder(spec)},
        )
        self._announce(spec)

    def append(self, spec: TableSpec, df: DataFrame) -> int:
        appended_count = super().append(spec, df)
        self._announce(spec)
        return appended_count

    def _install(
        self, spec: TableSpec, partition: Partition, version: int, staging_dir: str
    ) -> None:
        super()._install(spec, partition, version, staging_dir)
        self._announce(spec)

    def _stored_schema(self, spec: TableSpec) -> StructType | None:
        if self.spark.catalog.tableExists(self._identifier(spec)):
            return self.spark.table(self._identifier(spec)).schema
        return super()._stored_schema(spec)

    def _identifier(self, spec: TableSpec) -> str:
        return f"{quoted(self.name)}.{quoted(spec.name)}"

    def _announce(self, spec: TableSpec) -> None:
        """Set each partition's location in the catalog to its current version."""
        alter_table = f"ALTER TABLE {self._identifier(spec)}"
        for partition, version in self._versions(spec).items():
            version_dir = (
                f"{self._folder(spec)}/{_partition_path(spec, partition, version)}"
            )
            if version_dir not in self._announced:
                clause = (
                    f"PARTITION ({_partition_predicate(spec, partition).replace(' AND ', ', ')})"
                    if partition
                    else ""
                )
                if partition:
                    self.spark.sql(
                        f"{alter_table} ADD IF NOT EXISTS {clause} LOCATION :at",
                        {"at": version_dir},
                    )
                if version or not partition:
                    self.spark.sql(
                        f"{alter_table} {clause} SET LOCATION :at", {"at": version_dir}
                    )
                self._announced.add(version_dir)
        self.spark.catalog.refreshTable(self._identifier(spec))


def open_database(spark: SparkSession, database: str | Store) -> Store:
    """Open a catalog database by name, or return the given store unchanged."""
    return CatalogDatabase(spark, database) if isinstance(database, str) else database


def _write(
    spec: TableSpec, df: DataFrame, path: str, versions: Mapping[Partition, int]
) -> int:
    """Append sorted files to the given partition versions (default 0) and return the number of rows written."""
    version, observation = F.lit(0), Observation()
    for partition in filter(versions.get, versions):
        version = F.when(
            F.expr(_partition_predicate(spec, partition)), versions[partition]
        ).otherwise(version)
    partition_by = (*spec.partition_by, VERSION_COLUMN)
    df = df.observe(observation, F.count("*").alias("rows")).withColumn(
        VERSION_COLUMN, version
    )
    writer = (
        df.sortWithinPartitions(*partition_by, *spec.order)
        .write.partitionBy(*partition_by)
        .option("compression", "zstd")
    )
    writer.options(**_SMALL_PAGE_OPTIONS).option(
        _COMMIT_ATTEMPT_SETTING, secrets.randbits(31)
    ).parquet(path, mode="append")
    return observation.get["rows"]


def _partition_path(spec: TableSpec, partition: Partition, version: int) -> str:
    return "/".join(
        f"{name}={value}"
        for name, value in zip(
            (*spec.partition_by, VERSION_COLUMN), (*partition, version)
        )
    )


def _partition_predicate(spec: TableSpec, partition: Partition) -> str:
    return (
        " AND ".join(
            f"{quoted(name)} = {value}"
            for name, value in zip(spec.partition_by, partition)
        )
        or "true"
    )


def _change_key(spec: TableSpec) -> list[str]:
    """Return the merge key: the table's key columns plus its partition columns."""
    return list(dict.fromkeys((*spec.key, *spec.partition_by)))
