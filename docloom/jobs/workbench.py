"""Run Spark SQL queries against the tables in an export folder."""

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from docloom.frames import rename_columns_by_position, create_local_df
from docloom.functions.names import make_names_unique, derive_view_name
from docloom.functions.sql_text import identifier, literal
from docloom.session import bind_to_session, clone_session
from docloom.sinks.results import WriteResult, deliver_csv, deliver_parquet
from docloom.sources.folders import list_tables
from docloom.sources.tables import (
    READ_ERRORS,
    describe_error,
    read_valid_tables,
    build_string_schema,
)

logger = logging.getLogger(__name__)

SAMPLE_ROWS = 10

# As in standard SQL, double quotes delimit identifiers rather than string literals.
ANSI_SQL_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
}


class QueryError(Exception):
    """Raised when a query fails. The message includes the cause and the available tables."""

    def __init__(self, reason: str, tables: Collection[str]):
        super().__init__(f"{reason}\nAvailable tables: {', '.join(tables) or 'none'}")
        self.tables = list(tables)


class Workbench:
    """Registers each table in a folder as a temp view, in an isolated session to avoid replacing existing views.

    Each view is named after its file, with hyphens and spaces replaced by ``_``. ``only`` limits which views are
    registered. Files that are unreadable, or whose view name collides with an earlier path's, are listed in ``skipped``.
    SQL is case-insensitive, so given columns ``rating`` and ``Rating``, the second is renamed to ``Rating_1``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, only: Collection[str] | None = None
    ):
        self.session = clone_session(spark, ANSI_SQL_CONF)
        self.skipped: dict[str, str] = {}
        paths_by_view = self._claim_names(folder, only)
        tables = read_valid_tables(self.session, paths_by_view)
        for name, df in tables.items():
            bind_to_session(
                df.toDF(*make_names_unique(df.columns)), self.session
            ).createTempView(identifier(name))
        self.skipped |= {
            path: "it can't be read"
            for name, path in paths_by_view.items()
            if name not in tables
        }
        self.tables = list(tables)
        other_sessions = [
            df.sparkSession
            for df in tables.values()
            if df.sparkSession is not self.session
        ]
        self._result_session = other_sessions[0] if other_sessions else spark

    def expect(self, name: str, columns: Sequence[str]) -> None:
        """Ensure a view exists with the given columns. A missing view is created empty; missing columns are null."""
        view_df = create_local_df(self.session, [], build_string_schema(columns))
        if name in self.tables:
            view_df = self.session.table(identifier(name)).unionByName(
                view_df, allowMissingColumns=True
            )
            self.session.catalog.dropTempView(name)
        else:
            self.tables.append(name)
        view_df.createTempView(identifier(name))

    def sql(self, query: str) -> DataFrame:
        """Return a query's lazy result, bound to the caller's session unless a table needs a case-sensitive scan."""
        try:
            result_df = self.session.sql(query)
        except AnalysisException as error:
            raise QueryError(describe_error(error), self.tables) from error
        return bind_to_session(
            rename_columns_by_position(result_df), self._result_session
        ).toDF(*result_df.columns)

    def deliver(self, query: str, path: str, file_format: str) -> WriteResult:
        """Run a query and write the full result as ``csv`` or ``parquet``, overwriting any existing output."""
        write = {"csv": deliver_csv, "parquet": deliver_parquet}[file_format]
        with self.explaining_errors():
            return write(self.sql(query), path)

    @contextmanager
    def explaining_errors(self) -> Iterator[None]:
        """Re-raise query execution errors, such as an invalid cast, as :class:`QueryError`."""
        try:
            yield
        except READ_ERRORS as error:
            raise QueryError(describe_error(error), self.tables) from error

    def first_rows_sql(self) -> str:
        """Build a starter query that previews the first table."""
        return f"SELECT * FROM {identifier(self._some_tables()[0])} LIMIT {SAMPLE_ROWS}"

    def record_counts_sql(self) -> str:
        """Build a query that counts the records in each table."""
        return "\nUNION ALL\n".join(
            f"SELECT {literal(name)} AS file_name, count(*) AS record_count FROM {identifier(name)}"
            for name in self._some_tables()
        )

    def _some_tables(self) -> list[str]:
        if not self.tables:
            raise QueryError("The folder has no readable Parquet tables.", self.tables)
        return self.tables

    def _claim_names(self, folder: str, only: Collection[str] | None) -> dict[str, str]:
        files = [(file.path, file.name) for file in list_tables(self.session, folder)]
        view_names_df = create_local_df(
            self.session, files, "path string, name string"
        ).selectExpr("path", derive_view_name("name"))
        assigned_views = {}
        for path, name in sorted(view_names_df.collect()):
            if only is not None and name not in only:
                continue
            _, assigned_path = assigned_views.setdefault(name.lower(), (name, path))
            if assigned_path != path:
                self.skipped[path] = f"{assigned_path} has taken the name {name}"
                logger.warning("Skipping %s: %s", path, self.skipped[path])
        return dict(assigned_views.values())
