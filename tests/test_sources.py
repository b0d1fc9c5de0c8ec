"""Readers: compressed text, small-file packing and headerless delimited tables."""

from __future__ import annotations

import gzip
import os

from linework import jobs
from linework.functions import WHITESPACE
from linework.plans import payroll, words
from linework.sources.feeds import scan_small_files, scan_text_lines
from linework.sources.payroll import DEPARTMENT_SCHEMA, EMPLOYEE_SCHEMA, read_delimited


def test_gzip_text_is_read_transparently(spark, tmp_dir):
    with gzip.open(os.path.join(tmp_dir, "a.txt.gz"), "wt") as fh:
        fh.write("x y\nz\n")
    with open(os.path.join(tmp_dir, "b.txt"), "w") as fh:
        fh.write("y\n")
    lines = scan_text_lines(spark, tmp_dir)
    assert sorted(r.line for r in lines.collect()) == ["x y", "y", "z"]


def test_small_files_are_packed_into_few_tasks(spark, tmp_dir):
    for i in range(40):
        with open(os.path.join(tmp_dir, f"f{i:02d}.txt"), "w") as fh:
            fh.write(f"w{i % 3}\tcommon\n")
    lines = scan_small_files(spark, tmp_dir)
    assert lines.rdd.getNumPartitions() <= 2
    counts = {r.word: r.n for r in words.count_words(lines, WHITESPACE).collect()}
    assert counts["common"] == 40 and counts["w0"] == 14
    plain = spark.read.text(tmp_dir)
    assert plain.rdd.getNumPartitions() >= lines.rdd.getNumPartitions()


def test_delimited_payroll_gives_the_same_top_earners(spark, data_root, tmp_dir):
    src = data_root / "sf0.01"
    emp = spark.read.parquet(str(src / "employees.parquet"))
    dept = spark.read.parquet(str(src / "departments.parquet"))
    emp_csv, dept_csv = os.path.join(tmp_dir, "emp"), os.path.join(tmp_dir, "dept")
    emp.write.option("nullValue", "").csv(emp_csv)
    dept.write.csv(dept_csv)
    parsed = read_delimited(spark, emp_csv, EMPLOYEE_SCHEMA)
    assert parsed.count() == emp.count()
    out = os.path.join(tmp_dir, "top")
    jobs.export_top_earners(spark, dept_csv, emp_csv, out, fmt="text")
    written = sorted(r.value for r in spark.read.text(out).collect())
    best = payroll.top_earners(emp.dropDuplicates(), read_delimited(spark, dept_csv, DEPARTMENT_SCHEMA))
    assert written == sorted(f"{r.dname},{r.ename},{r.sal}" for r in best.collect())
