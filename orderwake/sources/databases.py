"""Keyed tables in a relational database, used to serve reports to dashboards.

A table address has the form ``<JDBC URL>#<table>``. The JDBC driver jar must be on Spark's classpath. Settings under
``spark.orderwake.jdbc.``, such as ``user``, ``password``, ``batchsize`` and ``numPartitions``, become JDBC options.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, struct, to_json, unix_micros, when
from pyspark.sql.types import DoubleType, StructField, StructType

from orderwake.schemas import STRING, TIMESTAMP
from orderwake.session import get_settings_by_prefix
from orderwake.sources.stores import KeyedTable

JDBC_SCHEME = "jdbc:"
JDBC_OPTIONS_PREFIX = "spark.orderwake.jdbc."
# Limit concurrent read and write tasks so that a large cluster doesn't exhaust the database's connections.
MAX_CONNECTIONS = 16

# Column types for new tables: standard SQL, with per-dialect overrides. Unlisted types use their Spark names.
_SQL_TYPES = {STRING: "VARCHAR(32000)", DoubleType(): "DOUBLE PRECISION"}
_DIALECT_TYPES = dict.fromkeys(
    ["mysql", "mariadb"], {STRING: "TEXT", TIMESTAMP: "DATETIME(3)"}
)
_KEY_HASH_COL = "key_hash"
_REMOVED_COL = "row_removed"
# Some databases reject the null that Spark sends for string columns, so the staging table uses this sentinel instead.
_NULL_SENTINEL = "null-5f0c1e7a9b3d4c62"


def open_table(
    spark: SparkSession,
    address: str,
    columns: StructType,
    keys: Sequence[str],
    column_mapping: Mapping[str, str] | None = None,
) -> KeyedTable | DatabaseTable:
    """Open the keyed table at ``address``, which is either a folder path or ``<JDBC URL>#<table>``."""
    if str(address).startswith(JDBC_SCHEME):
        return DatabaseTable(spark, address, columns, keys, column_mapping)
    return KeyedTable(spark, address, columns, keys)


class DatabaseTable:
    """A database table with one row per distinct combination of ``keys``.

    The primary key is ``key_hash``, the SHA-256 of the key values. Keys can therefore be null or of any length, and
    are sensitive to case and trailing spaces regardless of the database's collation.

    Spark's JDBC writer only supports inserts, so executors write to the staging table ``<table>_changes`` in
    parallel, and a single transaction then merges it into the target table. Applying changes is idempotent.
    ``column_mapping`` maps DataFrame column names to database column names where they differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        address: str,
        columns: StructType,
        keys: Sequence[str],
        column_mapping: Mapping[str, str] | None = None,
    ):
        url, _, self.name = address.rpartition("#")
        if not url or not self.name.isidentifier():
            raise ValueError("expected a JDBC URL followed by # and a plain table name")
        self.spark = spark
        self.schema = columns
        self.keys = list(keys)
        self._changes = f"{self.name}_changes"
        self._stored_names = {
            name: (column_mapping or {}).get(name, name) for name in columns.names
        }
        self._options = {
            "url": url,
            "numPartitions": str(MAX_CONNECTIONS),
            **get_settings_by_prefix(spark, JDBC_OPTIONS_PREFIX),
        }
        with closing(self._connect()) as connection:
            self._quote = connection.getMetaData().getIdentifierQuoteString()
        self._create()

    def read(self) -> DataFrame:
        """Read all rows in parallel, range-partitioned on the last non-string column."""
        stored_df = self._load(dbtable=self.name, **self._ranges())
        return (
            stored_df.select(*self._stored_names.values())
            .toDF(*self.schema.names)
            .to(self.schema)
        )

    def upsert(
        self, df: DataFrame, batch_id: str | None = None, delete: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have unique keys. Rows matching ``delete`` delete their key instead."""
        self._apply(df, lit(False) if delete is None else delete, whole_table=False)

    def replace(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._apply(df, lit(False), whole_table=True)

    def clear(self) -> None:
        """Delete all rows without dropping the table."""
        self._execute(f"DELETE FROM {self.name}")

    def _load(self, **options: str) -> DataFrame:
        return self.spark.read.format("jdbc").options(**self._options, **options).load()

    def _ranges(self) -> dict[str, str]:
        """Return the JDBC options for a range-partitioned read. The bounds never filter out rows."""
        non_string_cols = [
            field.name for field in self.schema if field.dataType != STRING
        ]
        if not non_string_cols:
            return {}
        partition_col = self._quoted(non_string_cols[-1])
        bounds_df = self._load(
            query=f"SELECT MIN({partition_col}) AS low_end, MAX({partition_col}) AS high_end FROM {self.name}"
        )
        lower, upper = bounds_df.select(
            *[col(name).cast(STRING) for name in bounds_df.columns]
        ).first()
        return (
            {}
            if lower == upper
            else {
                "partitionColumn": partition_col,
                "lowerBound": lower,
                "upperBound": upper,
            }
        )

    def _create(self) -> None:
        sql_types = _SQL_TYPES | _DIALECT_TYPES.get(
            self._options["url"].split(":")[1], {}
        )
        column_types = {
            field.name: sql_types.get(field.dataType, field.dataType.simpleString())
            for field in self.schema
        }
        column_types[_KEY_HASH_COL] = "CHAR(64) NOT NULL"
        column_defs = ", ".join(
            f"{self._quoted(name)} {sql_type}"
            for name, sql_type in column_types.items()
        )
        if not self._can_select("1", self.name):
            self._execute(
                f"CREATE TABLE {self.name} ({column_defs}, PRIMARY KEY ({self._quoted(_KEY_HASH_COL)}))"
            )
        elif not self._can_select(self._quoted(_KEY_HASH_COL), self.name):
            raise ValueError(
                f"the table {self.name} has no column {_KEY_HASH_COL}; name a new table and rebuild the report"
            )
        if not self._can_select("1", self._changes):
            self._execute(
                f"CREATE TABLE {self._changes} ({column_defs}, {self._quoted(_REMOVED_COL)} INTEGER)"
            )

    def _can_select(self, expr: str, table: str) -> bool:
        with closing(self._connect()) as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT {expr} FROM {table} WHERE 1 = 0"
                ).close()
            except Py4JJavaError:
                return False
        return True

    def _apply(self, df: DataFrame, delete: Column, whole_table: bool) -> None:
        self._execute(f"DELETE FROM {self._changes}")
        key_hash = sha2(
            to_json(
                struct(*[_canonical_key_value(self.schema[key]) for key in self.keys])
            ),
            256,
        )
        flagged_df = df.select(
            *self.schema.names, key_hash, when(delete, 1).otherwise(0)
        )
        staged_df = flagged_df.toDF(
            *self._stored_names.values(), _KEY_HASH_COL, _REMOVED_COL
        ).fillna(_NULL_SENTINEL)
        staged_df.write.format("jdbc").options(
            **self._options, dbtable=self._changes
        ).mode("append").save()

        key = self._quoted(_KEY_HASH_COL)
        columns = self._quoted(*self.schema.names, _KEY_HASH_COL)
        select_list = ", ".join(
            f"NULLIF({name}, '{_NULL_SENTINEL}')" if field.dataType == STRING else name
            for field, name in zip(
                self.schema, map(self._quoted, self.schema.names), strict=True
            )
        )
        where_clause = (
            ""
            if whole_table
            else f" WHERE {key} IN (SELECT {key} FROM {self._changes})"
        )
        # Deduplicate with DISTINCT, because a retried task may have inserted its changes twice.
        select_sql = f"SELECT DISTINCT {select_list}, {key} FROM {self._changes} WHERE {self._quoted(_REMOVED_COL)} = 0"
        self._execute(
            f"DELETE FROM {self.name}{where_clause}",
            f"INSERT INTO {self.name} ({columns}) {select_sql}",
        )

    def _quoted(self, *names: str) -> str:
        """Return the database names of the given columns, quoted and comma-separated."""
        return ", ".join(
            f"{self._quote}{self._stored_names.get(name, name)}{self._quote}"
            for name in names
        )

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().executeUpdate(statement)
            except BaseException:
                connection.rollback()
                raise
            connection.commit()

    def _connect(self) -> JavaObject:
        """Open a connection through Spark's JDBC connection factory so that it uses the same driver jars."""
        jvm = self.spark._jvm
        jdbc = jvm.org.apache.spark.sql.execution.datasources.jdbc
        options = jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap({**self._options, "dbtable": self.name})
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self._options["url"])
        return dialect.createConnectionFactory(options).apply(-1)


def _canonical_key_value(field: StructField) -> Column:
    """Return a key column in a form that serialises to JSON losslessly and independently of the time zone."""
    return (
        unix_micros(field.name) if field.dataType == TIMESTAMP else col(field.name)
    ).alias(field.name)
