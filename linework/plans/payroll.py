"""Payroll jobs over employee and department tables.

Whole copies of an employee record are delivered now and then, so every job
first keeps identical rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions import dash_date_of
from linework.operators.hierarchy import chain_ends, descendant_counts
from linework.operators.ranking import argmax_per_group, competition_rank, top_n_per_group
from linework.sources.tables import read_table


def _employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees").dropDuplicates()


def _departments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "departments")


def _paid(employees: DataFrame) -> DataFrame:
    return employees.filter(F.col("sal").isNotNull() & F.col("deptno").isNotNull())


def top_earners(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """The best-paid employee of each department, lowest empno on a tie, joined to its name.

    The winner is chosen by a mergeable max before the join, so only one row
    per department meets the department table.
    """
    best = argmax_per_group(
        _paid(employees), ["deptno"], [F.col("sal"), -F.col("empno")], ["empno", "ename", "sal"]
    )
    return best.join(departments.select("deptno", "dname"), "deptno", "inner").select(
        "deptno", "dname", "empno", "ename", "sal"
    )


def top_earner_per_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each department, its best-paid employee with the department name."""
    # A repeated record cannot change who earns most, so duplicates stay in.
    return top_earners(read_table(spark, data_dir, "employees"), _departments(spark, data_dir))


def top_n_earners(employees: DataFrame, departments: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` best-paid employees of each department (lowest empno on ties), with the department name."""
    ranked = top_n_per_group(_paid(employees), ["deptno"], [F.col("sal").desc(), F.col("empno").asc()], n)
    return ranked.join(departments.select("deptno", "dname"), "deptno", "left").select(
        "deptno", F.col("rank").cast("int"), "dname", "empno", "ename", "sal"
    )


def top_n_earners_per_dept(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` best-paid employees of each department, ranked."""
    return top_n_earners(_employees(spark, data_dir), _departments(spark, data_dir), n)


def salary_stats(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Headcount and salary figures per department, empty departments and unknown ones included.

    Employees are aggregated per deptno first; the full outer join then meets
    one row per department from each side.
    """
    per = employees.groupBy("deptno").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.count("sal").alias("paid"),
        F.sum("sal").alias("total_sal"),
        F.avg("sal").alias("avg_sal"),
        F.min("sal").alias("min_sal"),
        F.max("sal").alias("max_sal"),
        F.sum("comm").alias("total_comm"),
    )
    depts = departments.select(F.col("deptno").alias("_d"), "dname")
    out = per.join(depts, per["deptno"] == depts["_d"], "full_outer")
    return out.select(
        F.coalesce("deptno", "_d").alias("deptno"),
        "dname",
        F.coalesce("headcount", F.lit(0)).cast("bigint").alias("headcount"),
        F.coalesce("paid", F.lit(0)).cast("bigint").alias("paid"),
        "total_sal", "avg_sal", "min_sal", "max_sal", "total_comm",
    )


def dept_salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and salary statistics per department."""
    return salary_stats(_employees(spark, data_dir), _departments(spark, data_dir))


def salary_ranks(employees: DataFrame) -> DataFrame:
    """Each paid employee's salary rank (ties share, gaps follow) and pay share in the department."""
    paid = _paid(employees).select("empno", "deptno", "sal")
    ranked = competition_rank(paid, ["deptno"], "sal", "sal_rank")
    sizes = paid.groupBy("deptno").agg(F.count(F.lit(1)).alias("dept_size"), F.sum("sal").alias("_payroll"))
    return ranked.join(sizes, "deptno").select(
        "empno", "deptno", "sal", "sal_rank", "dept_size",
        F.when(F.col("_payroll") != 0, F.col("sal") / F.col("_payroll")).alias("pay_share"),
    )


def salary_rank_within_dept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's salary rank and share of the department payroll."""
    return salary_ranks(_employees(spark, data_dir))


# Issue names in the order a quarantine report lists them.
EMPLOYEE_ISSUES = (
    "bad_hiredate", "unknown_dept", "missing_salary", "negative_salary",
    "dangling_manager", "self_manager", "missing_name",
)


def employee_issues(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Every employee field plus ``issues``: the schema expectations the record breaks."""
    known_depts = departments.select(F.col("deptno").alias("_dept"), F.lit(True).alias("_dept_ok")).distinct()
    known_emps = employees.select(F.col("empno").alias("_mgr_no"), F.lit(True).alias("_mgr_ok")).distinct()
    e = employees.join(known_depts, employees["deptno"] == known_depts["_dept"], "left").join(
        known_emps, F.col("mgr") == F.col("_mgr_no"), "left"
    )
    checks = {
        "bad_hiredate": dash_date_of("hiredate").isNull(),
        "unknown_dept": F.col("_dept_ok").isNull(),
        "missing_salary": F.col("sal").isNull(),
        "negative_salary": F.coalesce(F.col("sal") < 0, F.lit(False)),
        "dangling_manager": F.col("mgr").isNotNull() & F.col("_mgr_ok").isNull(),
        "self_manager": F.coalesce(F.col("mgr") == F.col("empno"), F.lit(False)),
        "missing_name": F.col("ename").isNull() | F.col("ename").rlike(r"^\s*\z"),
    }
    issues = F.array_compact(F.array(*[F.when(checks[k], F.lit(k)) for k in EMPLOYEE_ISSUES]))
    return e.select(*employees.columns, issues.alias("issues")).filter(F.size("issues") > 0)


def employee_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee records that break the payroll expectations, with the list of issues."""
    return employee_issues(_employees(spark, data_dir), _departments(spark, data_dir)).select("empno", "issues")


def chain_depths(employees: DataFrame) -> DataFrame:
    """Status, depth and top of every employee's management chain."""
    ends = chain_ends(employees.select("empno", "mgr").distinct(), node="empno", parent="mgr")
    return ends.select("empno", "status", "depth", F.col("top").alias("top_empno"))


def management_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each employee, the number of manager links to the top of the hierarchy and who is at the top."""
    return chain_depths(_employees(spark, data_dir))


def report_counts(employees: DataFrame) -> DataFrame:
    """Direct and total reports of every employee who manages someone else."""
    links = employees.select("empno", "mgr").distinct()
    direct = (
        links.filter(F.col("mgr").isNotNull() & (F.col("mgr") != F.col("empno")))
        .join(links.select(F.col("empno").alias("mgr")).distinct(), "mgr", "left_semi")
        .groupBy(F.col("mgr").alias("empno"))
        .agg(F.count_distinct("empno").alias("direct_reports"))
    )
    below = descendant_counts(links, node="empno", parent="mgr")
    return direct.join(below, "empno", "left").select(
        "empno", "direct_reports", F.coalesce("descendants", F.lit(0)).alias("total_reports")
    )


def manager_report_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each manager, direct reports and all employees below them in the hierarchy."""
    return report_counts(_employees(spark, data_dir))


def hire_cohorts(employees: DataFrame) -> DataFrame:
    """Per hiring year with a valid date: employees, paid employees and mean salary."""
    hired = employees.withColumn("_d", dash_date_of("hiredate")).filter(F.col("_d").isNotNull())
    return hired.groupBy(F.year("_d").alias("hire_year")).agg(
        F.count(F.lit(1)).alias("hired"), F.count("sal").alias("paid"), F.avg("sal").alias("avg_sal")
    )


def hire_year_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hiring year: employees hired, how many are paid, and their average salary."""
    return hire_cohorts(_employees(spark, data_dir))


# ---------------------------------------------------------------- the same results as DuckDB SQL

_EMP_SQL = "e AS (SELECT DISTINCT * FROM employees)"
_HIRE_SQL = """
CASE WHEN regexp_full_match(hiredate, '[0-9]+-[0-9]+-[0-9]+')
      AND TRY_CAST(split_part(hiredate, '-', 1) AS INTEGER) BETWEEN 1 AND 9999
     THEN TRY_CAST(format('{:04d}-{:02d}-{:02d}', TRY_CAST(split_part(hiredate, '-', 1) AS INTEGER),
                          TRY_CAST(split_part(hiredate, '-', 2) AS INTEGER),
                          TRY_CAST(split_part(hiredate, '-', 3) AS INTEGER)) AS DATE) END
"""

TOP_EARNER_PER_DEPT_SQL = f"""
WITH {_EMP_SQL},
k AS (SELECT *, row_number() OVER (PARTITION BY deptno ORDER BY sal DESC, empno) AS rk
      FROM e WHERE sal IS NOT NULL AND deptno IS NOT NULL)
SELECT k.deptno, d.dname, k.empno, k.ename, k.sal FROM k JOIN departments d ON k.deptno = d.deptno WHERE rk = 1
"""

TOP_N_EARNERS_PER_DEPT_SQL = f"""
WITH {_EMP_SQL},
k AS (SELECT *, row_number() OVER (PARTITION BY deptno ORDER BY sal DESC, empno) AS rk
      FROM e WHERE sal IS NOT NULL AND deptno IS NOT NULL)
SELECT k.deptno, CAST(rk AS INTEGER) AS rank, d.dname, k.empno, k.ename, k.sal
FROM k LEFT JOIN departments d ON k.deptno = d.deptno WHERE rk <= 3
"""

DEPT_SALARY_STATS_SQL = f"""
WITH {_EMP_SQL},
a AS (SELECT deptno, count(*) AS headcount, count(sal) AS paid, sum(sal) AS total_sal, avg(sal) AS avg_sal,
             min(sal) AS min_sal, max(sal) AS max_sal, sum(comm) AS total_comm FROM e GROUP BY 1)
SELECT coalesce(a.deptno, d.deptno) AS deptno, d.dname, coalesce(a.headcount, 0) AS headcount,
       coalesce(a.paid, 0) AS paid, total_sal, avg_sal, min_sal, max_sal, total_comm
FROM a FULL OUTER JOIN departments d ON a.deptno = d.deptno
"""

SALARY_RANK_WITHIN_DEPT_SQL = f"""
WITH {_EMP_SQL},
p AS (SELECT * FROM e WHERE sal IS NOT NULL AND deptno IS NOT NULL)
SELECT empno, deptno, sal, CAST(rank() OVER (PARTITION BY deptno ORDER BY sal DESC) AS INTEGER) AS sal_rank,
       count(*) OVER (PARTITION BY deptno) AS dept_size,
       CASE WHEN sum(sal) OVER (PARTITION BY deptno) <> 0 THEN sal / sum(sal) OVER (PARTITION BY deptno) END AS pay_share
FROM p
"""

EMPLOYEE_VALIDATION_SQL = f"""
WITH {_EMP_SQL},
i AS (
  SELECT empno, list_filter([
    CASE WHEN {_HIRE_SQL} IS NULL THEN 'bad_hiredate' END,
    CASE WHEN deptno IS NULL OR deptno NOT IN (SELECT deptno FROM departments) THEN 'unknown_dept' END,
    CASE WHEN sal IS NULL THEN 'missing_salary' END,
    CASE WHEN sal < 0 THEN 'negative_salary' END,
    CASE WHEN mgr IS NOT NULL AND mgr NOT IN (SELECT empno FROM e) THEN 'dangling_manager' END,
    CASE WHEN mgr = empno THEN 'self_manager' END,
    CASE WHEN ename IS NULL OR regexp_full_match(ename, '\\s*') THEN 'missing_name' END
  ], lambda x: x IS NOT NULL) AS issues
  FROM e)
SELECT empno, issues FROM i WHERE len(issues) > 0
"""

HIRE_YEAR_COHORTS_SQL = f"""
WITH {_EMP_SQL},
h AS (SELECT *, {_HIRE_SQL} AS d FROM e)
SELECT CAST(year(d) AS INTEGER) AS hire_year, count(*) AS hired, count(sal) AS paid, avg(sal) AS avg_sal
FROM h WHERE d IS NOT NULL GROUP BY 1
"""

MANAGEMENT_CHAIN_DEPTH_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT empno, mgr FROM employees),
walk(start, cur, depth, path, status) AS (
  SELECT empno, empno, 0, [empno], NULL::VARCHAR FROM e
  UNION ALL
  SELECT w.start,
         CASE WHEN x.mgr IS NULL OR m.empno IS NULL OR list_contains(w.path, x.mgr) THEN w.cur ELSE x.mgr END,
         CASE WHEN x.mgr IS NULL OR m.empno IS NULL OR list_contains(w.path, x.mgr) THEN w.depth ELSE w.depth + 1 END,
         list_append(w.path, x.mgr),
         CASE WHEN x.mgr IS NULL THEN 'root' WHEN m.empno IS NULL THEN 'dangling'
              WHEN list_contains(w.path, x.mgr) THEN 'cycle' END
  FROM walk w JOIN e x ON x.empno = w.cur LEFT JOIN e m ON m.empno = x.mgr
  WHERE w.status IS NULL)
SELECT start AS empno, status,
       CAST(CASE WHEN status <> 'cycle' THEN depth END AS INTEGER) AS depth,
       CASE WHEN status <> 'cycle' THEN cur END AS top_empno
FROM walk WHERE status IS NOT NULL
"""

MANAGER_REPORT_COUNTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT empno, mgr FROM employees),
up(d, a) AS (
  SELECT x.empno, x.mgr FROM e x JOIN e m ON m.empno = x.mgr
  UNION
  SELECT up.d, x.mgr FROM up JOIN e x ON x.empno = up.a JOIN e m ON m.empno = x.mgr),
direct AS (SELECT mgr AS empno, count(DISTINCT empno) AS direct_reports FROM e
           WHERE mgr IS NOT NULL AND mgr <> empno AND mgr IN (SELECT empno FROM e) GROUP BY 1),
total AS (SELECT a AS empno, count(*) AS total_reports FROM up WHERE d <> a GROUP BY 1)
SELECT direct.empno, direct.direct_reports, coalesce(total.total_reports, 0) AS total_reports
FROM direct LEFT JOIN total ON direct.empno = total.empno
"""

SQL_CASES = [
    (top_earner_per_dept, TOP_EARNER_PER_DEPT_SQL),
    (top_n_earners_per_dept, TOP_N_EARNERS_PER_DEPT_SQL),
    (dept_salary_stats, DEPT_SALARY_STATS_SQL),
    (salary_rank_within_dept, SALARY_RANK_WITHIN_DEPT_SQL),
    (employee_validation, EMPLOYEE_VALIDATION_SQL),
    (hire_year_cohorts, HIRE_YEAR_COHORTS_SQL),
    (management_chain_depth, MANAGEMENT_CHAIN_DEPTH_SQL),
    (manager_report_counts, MANAGER_REPORT_COUNTS_SQL),
]
