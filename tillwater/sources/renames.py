"""Distributed file renames that run inside Spark tasks.

Python workers cannot access the Hadoop FileSystem API, so the calls are built as Catalyst
expressions. The executor JVMs evaluate them with the session's Hadoop configuration, which works on
any file system that Spark can write to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwater.runtime import materialize, get_shuffle_partitions
from tillwater.sources.files import Location

_CATALYST_EXPRESSIONS_PACKAGE = "org.apache.spark.sql.catalyst.expressions"
_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def rename_all(files_df: DataFrame, source: Location, target: Location) -> DataFrame:
    """Move each relative ``path`` from ``source`` to ``target`` and return the failed renames.

    Files that are no longer in ``source`` are skipped, so a task or the whole call can be retried.
    Existing files are never overwritten: ``taken`` is true for a failure whose target exists.
    """
    fs = _FileSystemCalls(files_df.sparkSession)
    source_path = fs.path_below(source)
    target_path = fs.path_below(target)
    # CASE WHEN guarantees evaluation order, whereas AND and OR do not.
    outcome = (
        F.when(~fs.call("exists", source_path), "done")
        .when(fs.call("exists", target_path), "taken")
        .when(~fs.call("mkdirs", fs.parent(target_path)), "refused")
        .when(fs.call("rename", source_path, target_path), "done")
        .otherwise("refused")
    )
    num_partitions = min(
        get_shuffle_partitions(files_df.sparkSession), max(files_df.count(), 1)
    )
    paths_df = files_df.select("path").repartition(num_partitions, "path")
    failed_df = paths_df.withColumn("outcome", outcome).where("outcome != 'done'")
    # Recheck the source, since another attempt of the same task may have moved the file first.
    failed_df = failed_df.where(fs.call("exists", source_path))
    return materialize(failed_df.selectExpr("path", "outcome = 'taken' AS taken"))


class _FileSystemCalls:
    """Builds Catalyst expressions that call Hadoop's ``FileSystem`` once per row."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._columns = self._class("org.apache.spark.sql.classic.ExpressionUtils")
        conf = spark._jsparkSession.sessionState().newHadoopConf()
        serializable_conf = self._class(
            "org.apache.spark.util.SerializableConfiguration"
        )(conf)
        conf_expr = self._class(f"{_CATALYST_EXPRESSIONS_PACKAGE}.Literal").fromObject(
            serializable_conf
        )
        self._settings = self._invoke(
            conf_expr, "value", "org.apache.hadoop.conf.Configuration"
        )

    def path_below(self, root: Location):
        """Build a Hadoop ``Path`` expression that resolves the ``path`` column against ``root``."""
        full_path = F.concat(F.lit(f"{root.absolute()}/"), "path")
        path_str = self._invoke(
            self._columns.expression(full_path._jc), "toString", "java.lang.String"
        )
        path_type = self._type(_HADOOP_PATH_CLASS)
        scala_none = self._class("scala.Option").empty()
        new_instance = self._class(
            f"{_CATALYST_EXPRESSIONS_PACKAGE}.objects.NewInstance"
        )
        return new_instance(
            path_type.cls(),
            self._seq(path_str),
            self._seq(),
            True,
            path_type,
            scala_none,
        )

    def parent(self, path):
        return self._invoke(path, "getParent", _HADOOP_PATH_CLASS)

    def call(self, method: str, *paths) -> Column:
        """Return a boolean column that calls ``method`` on the first path's file system."""
        fs_class = "org.apache.hadoop.fs.FileSystem"
        fs = self._invoke(paths[0], "getFileSystem", fs_class, self._settings)
        return Column(self._columns.column(self._invoke(fs, method, "boolean", *paths)))

    def _invoke(self, target, method: str, return_type: str, *args):
        """Build an ``Invoke`` expression.

        The last flag marks it as nondeterministic, so Spark won't duplicate or reuse the call.
        """
        invoke = self._class(f"{_CATALYST_EXPRESSIONS_PACKAGE}.objects.Invoke")
        data_type = self._type(return_type)
        return invoke(
            target, method, data_type, self._seq(*args), self._seq(), True, True, False
        )

    def _type(self, name: str):
        if name == "boolean":
            return self._class("org.apache.spark.sql.types.DataTypes").BooleanType
        java_class = self._class(name)._java_lang_class
        return self._class("org.apache.spark.sql.types.ObjectType")(java_class)

    def _seq(self, *items):
        return self._jvm.PythonUtils.toSeq(list(items))

    def _class(self, name: str):
        return getattr(self._jvm, name)
