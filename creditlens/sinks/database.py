"""Result tables in a relational database.

Executors write new rows to a staging table of their own over parallel JDBC
connections. One transaction then moves them to the result table, for a tagged
analysis together with the removal of its earlier rows. Readers so see either
the old rows or the new ones, and a run that fails leaves the old ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditlens import schemas
from creditlens.sinks.results import to_user_results
from creditlens.sources.tables import conform

USER_TABLE, TAGGED_TABLE = "USER_RESULTS", "TAGGED_RESULTS"

_USERS = StructType().add("uid", "string").add("price_sum", "decimal(30,10)").add("loan_amount_sum", "decimal(30,10)")
_TEXT_LENGTHS = {"uid": 64, "sex": 16, "loan_start": 32, "type": 16}


def _column_types(schema: StructType) -> dict[str, str]:
    """Database type of each column; these names are common to the usual databases."""
    names = {"integer": "INT", "long": "BIGINT", "string": "VARCHAR"}
    return {
        f.name: f"VARCHAR({_TEXT_LENGTHS[f.name]})" if f.dataType.typeName() == "string" else names.get(f.dataType.typeName(), f.dataType.simpleString().upper())
        for f in schema
    }


class ResultDatabase:
    """The per-user and the tagged result table of one database.

    ``properties`` are JDBC connection properties such as ``user``, ``password``
    and ``driver``. Missing result tables are created with declared types.
    """

    def __init__(self, spark: SparkSession, url: str, properties: dict | None = None):
        self.spark, self.url, self.properties = spark, url, properties or {}
        self._create(USER_TABLE, _USERS)
        self._create(TAGGED_TABLE, schemas.TAGGED_RESULTS)

    def _quoted(self, name: str) -> str:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).quoteIdentifier(name)

    def _connect(self):
        jvm = self.spark._jvm
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(self.properties["driver"])
        return jvm.java.sql.DriverManager.getConnection(self.url, properties)

    @staticmethod
    def _exists(connection, table: str) -> bool:
        metadata = connection.getMetaData()
        name = table.lower() if metadata.storesLowerCaseIdentifiers() else table
        return metadata.getTables(None, None, name, None).next()

    def _create(self, table: str, schema: StructType) -> None:
        connection = self._connect()
        try:
            if not self._exists(connection, table):
                columns = ", ".join(f"{self._quoted(n)} {t}" for n, t in _column_types(schema).items())
                connection.createStatement().executeUpdate(f"CREATE TABLE {table} ({columns})")
        finally:
            connection.close()

    def _publish(self, rows: DataFrame, table: str, replaced_type: str | None = None) -> None:
        """Add rows to a result table, in place of the earlier ones of a type if one is given."""
        staging = f"STAGING_{uuid.uuid4().hex[:20].upper()}"
        columns = ", ".join(map(self._quoted, rows.columns))
        try:
            rows.write.mode("errorifexists").jdbc(self.url, staging, properties=self.properties)
            connection = self._connect()
            try:
                connection.setAutoCommit(False)
                if replaced_type is not None:
                    delete = connection.prepareStatement(f"DELETE FROM {table} WHERE {self._quoted('type')} = ?")
                    delete.setString(1, replaced_type)
                    delete.executeUpdate()
                connection.createStatement().executeUpdate(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staging}")
                connection.commit()
            except Exception:
                connection.rollback()
                raise
            finally:
                connection.close()
        finally:
            self._drop(staging)

    def _drop(self, staging: str) -> None:
        """Drop a staging table of this run, if it was created at all."""
        connection = self._connect()
        try:
            if self._exists(connection, staging):
                connection.createStatement().executeUpdate(f"DROP TABLE {staging}")
        finally:
            connection.close()

    def append_users(self, users: DataFrame, amount: str = "price_sum") -> None:
        """Append a per-user list; ``amount`` is stored as ``price_sum``."""
        self._publish(conform(to_user_results(users, amount), _USERS), USER_TABLE)

    def replace_tagged(self, rows: DataFrame, tag: str) -> None:
        """Replace the rows of one analysis, also by none; ``rows`` have the tagged layout."""
        self._publish(rows, TAGGED_TABLE, tag)

    def read(self) -> DataFrame:
        """Rows of both tables under ``result_table`` 'per_user' or 'tagged'; columns that a table lacks are null."""
        tables = []
        for name, table, schema in (("per_user", USER_TABLE, _USERS), ("tagged", TAGGED_TABLE, schemas.TAGGED_RESULTS)):
            stored = self.spark.read.jdbc(self.url, table, properties=self.properties)
            tables.append(conform(stored, schema).withColumn("result_table", F.lit(name)))
        both = tables[0].unionByName(tables[1], allowMissingColumns=True)
        return both.select("result_table", *_USERS.names, *schemas.TAGGED_RESULTS.names)
