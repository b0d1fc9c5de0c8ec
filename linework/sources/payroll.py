"""Payroll inputs: department and employee tables.

Delivered either as Parquet tables or as headerless comma-separated text with
a fixed column order, where an empty field is a missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column order of the delimited files.
DEPARTMENT_SCHEMA = "deptno bigint, dname string, loc int"
EMPLOYEE_SCHEMA = (
    "empno bigint, ename string, job string, mgr bigint, hiredate string, sal double, comm double, deptno bigint"
)


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """A headerless delimited table with a fixed schema: no inference, no quoting.

    Fields that do not parse as their column's type become null rather than
    failing the read.
    """
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("sep", sep)
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_payroll(spark: SparkSession, path: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """A payroll table from Parquet or from headerless delimited text (``fmt='csv'``)."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    return read_delimited(spark, path, schema)
