"""Staff directory reports over ``departments`` and ``employees``.

The ranking reports need the full outer join of the two tables on the
department id. It is built as the employees' left join to departments plus the
departments no employee points to. That keeps the large, skewed employee side
out of a full-outer sort-merge join (which can neither broadcast nor split a
hot department): the left join broadcasts the department side when its size
allows and otherwise lets adaptive execution split the hot key, and the
empty-department test anti-joins against the employees' distinct pairs of
department and salary, which collapse map-side and which the ranks need anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.collation import comparing
from ledgerline.operators.ranking import dense_rank_desc, top_k_with_ties
from ledgerline.sources.tables import read_tables

MISSING_DEPARTMENT = "Missing Department"


def staff_with_departments(departments: DataFrame, employees: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Full outer join of staff and departments on the department id.

    Columns: dept_id (the department's, NULL for unmatched staff),
    department_name (raw), emp_id, employee, salary. Also returns all of its
    combinations of department_name and salary. These and the departments
    without staff come from one aggregation of the employees by department and
    salary, so the employees are read twice in all: for it and for the rows.
    """
    dept = departments.select(F.col("dept_id"), F.col("name").alias("department_name"))
    staff = employees.select("emp_id", F.col("name").alias("employee"), "salary",
                             F.col("dept_id").alias("emp_dept_id"))
    paid = employees.select(F.col("dept_id").alias("emp_dept_id"), "salary").distinct()
    # Plain equality would filter NULL ids out of this side alone, and so read it apart.
    has_staff = dept["dept_id"].isNotNull() & dept["dept_id"].eqNullSafe(paid["emp_dept_id"])
    empty = (dept.join(paid, has_staff, "left_anti")
             .select("dept_id", "department_name",
                     F.lit(None).cast("long").alias("emp_id"),
                     F.lit(None).cast("string").alias("employee"),
                     F.lit(None).cast("long").alias("salary")))
    cols = ["dept_id", "department_name", "emp_id", "employee", "salary"]
    rows = staff.join(dept, staff["emp_dept_id"] == dept["dept_id"], "left").select(*cols).unionByName(empty)
    named = paid.join(dept, paid["emp_dept_id"] == dept["dept_id"], "left").select("department_name", "salary")
    return rows, named.unionByName(empty.select("department_name", "salary"))


def rank_top_earners(departments: DataFrame, employees: DataFrame, k: int = 3, collation: str | None = None) -> DataFrame:
    """Staff on one of the k highest distinct salaries of their department name.

    Departments sharing an exact name rank together; unassigned staff and
    NULL-named departments form one NULL group, labelled 'Missing Department'.
    Ranking happens on the raw name, the label is applied afterwards. With a
    ``collation`` such as ``UTF8_LCASE``, names that it holds equal rank together
    and each row keeps its own spelling.
    """
    rows, salaries = staff_with_departments(comparing(departments, collation, "name"), employees)
    ranked = top_k_with_ties(rows, ["department_name"], "salary", k, "salary_rank", salaries)
    return ranked.select(
        F.coalesce("department_name", F.lit(MISSING_DEPARTMENT)).alias("department"),
        "employee", "salary")


def rank_salaries(departments: DataFrame, employees: DataFrame, collation: str | None = None) -> DataFrame:
    """Every joined row with its dense salary rank inside its department name,
    names being compared by ``collation`` if given."""
    rows, salaries = staff_with_departments(comparing(departments, collation, "name"), employees)
    ranked = dense_rank_desc(rows, ["department_name"], "salary", "salary_rank", salaries)
    return ranked.select(
        "dept_id", "emp_id",
        F.coalesce("department_name", F.lit(MISSING_DEPARTMENT)).alias("department"),
        "salary", "salary_rank")


def roster(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Per department: headcount and its staff names sorted, repeats kept.

    Staff are aggregated by department id before the join, so only one row
    per department crosses to the join.
    """
    per_dept = (employees.where(F.col("dept_id").isNotNull()).groupBy("dept_id").agg(
        F.count(F.lit(1)).alias("headcount"),
        F.expr("listagg(name, ', ') WITHIN GROUP (ORDER BY name)").alias("names")))
    return (departments.join(per_dept, "dept_id", "left").select(
        "dept_id", F.col("name").alias("department"),
        F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"), "names"))


def salary_summary(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Per department id: headcount, salaried staff and salary statistics.

    Staff whose department id is NULL or unknown are reported together under
    a NULL dept_id. Partial sums per raw id are merged exactly after the join.
    """
    per_id = employees.groupBy(F.col("dept_id").alias("raw_id")).agg(
        F.count(F.lit(1)).alias("headcount"), F.count("salary").alias("salaried"),
        F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary"),
        F.sum("salary").alias("total_salary"))
    dept = departments.select("dept_id", F.col("name").alias("department"))
    matched = dept.join(per_id, dept["dept_id"] == per_id["raw_id"], "left")
    known = matched.select(
        "dept_id", "department",
        F.coalesce("headcount", F.lit(0)).alias("headcount"),
        F.coalesce("salaried", F.lit(0)).alias("salaried"),
        "min_salary", "max_salary", "total_salary")
    orphans = (per_id.join(dept, per_id["raw_id"] == dept["dept_id"], "left_anti")
               .agg(F.sum("headcount").alias("headcount"), F.sum("salaried").alias("salaried"),
                    F.min("min_salary").alias("min_salary"), F.max("max_salary").alias("max_salary"),
                    F.sum("total_salary").alias("total_salary"))
               .where(F.col("headcount") > 0)
               .select(F.lit(None).cast("long").alias("dept_id"),
                       F.lit(None).cast("string").alias("department"),
                       "headcount", "salaried", "min_salary", "max_salary", "total_salary"))
    out = known.unionByName(orphans)
    return out.select(
        "dept_id", "department", F.col("headcount").cast("long"), F.col("salaried").cast("long"),
        F.col("min_salary").cast("long"), F.col("max_salary").cast("long"),
        F.col("total_salary").cast("long"),
        F.try_divide(F.col("total_salary").cast("double"), F.col("salaried")).alias("avg_salary"))


def staff_without_department(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Staff whose department id is NULL or names no department."""
    ids = departments.select(F.col("dept_id").alias("known_id"))
    return (employees.join(ids, employees["dept_id"] == ids["known_id"], "left_anti").select(
        "emp_id", "name", "dept_id",
        F.when(F.col("dept_id").isNull(), "no_department_id")
         .otherwise("unknown_department").alias("reason")))


def departments_without_staff(departments: DataFrame, employees: DataFrame) -> DataFrame:
    """Departments that no employee points to."""
    used = employees.select(F.col("dept_id").alias("used_id")).where("used_id IS NOT NULL").distinct()
    return departments.join(used, departments["dept_id"] == used["used_id"], "left_anti").select(
        "dept_id", "name")


def salary_quantiles(employees: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of salaries per department id.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    hot department is summarised map-side; rank error is at most n/accuracy.
    """
    return (employees.where(F.col("salary").isNotNull()).groupBy("dept_id").agg(
        F.count("salary").alias("salaried"),
        F.percentile_approx("salary", [0.5, 0.9], accuracy).alias("q"))
        .select("dept_id", "salaried", F.col("q")[0].cast("long").alias("p50"),
                F.col("q")[1].cast("long").alias("p90")))


# Job entry points: read the tables under base_dir and return the report.

def top_earners_per_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_top_earners(*read_tables(spark, base_dir, "departments", "employees"))


def department_salary_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_salaries(*read_tables(spark, base_dir, "departments", "employees"))


def department_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return roster(*read_tables(spark, base_dir, "departments", "employees"))


def department_salary_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_summary(*read_tables(spark, base_dir, "departments", "employees"))


def employees_without_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return staff_without_department(*read_tables(spark, base_dir, "departments", "employees"))


def departments_without_employees(spark: SparkSession, base_dir: str) -> DataFrame:
    return departments_without_staff(*read_tables(spark, base_dir, "departments", "employees"))


def approx_salary_quantiles_per_department(spark: SparkSession, base_dir: str) -> DataFrame:
    return salary_quantiles(*read_tables(spark, base_dir, "employees"))


# Reference SQL (DuckDB dialect) stating what the exact reports return.

TOP_EARNERS_PER_DEPARTMENT_SQL = """
WITH joined AS (
  SELECT d.name AS dname, e.name AS employee, e.salary
  FROM employees e FULL OUTER JOIN departments d ON e.dept_id = d.dept_id
), ranked AS (
  SELECT *, DENSE_RANK() OVER (PARTITION BY dname ORDER BY salary DESC NULLS LAST) AS rnk
  FROM joined
)
SELECT COALESCE(dname, 'Missing Department') AS department, employee, salary
FROM ranked WHERE rnk <= 3
"""

DEPARTMENT_SALARY_RANKS_SQL = """
SELECT d.dept_id, e.emp_id, COALESCE(d.name, 'Missing Department') AS department, e.salary,
       DENSE_RANK() OVER (PARTITION BY d.name ORDER BY e.salary DESC NULLS LAST)::BIGINT AS salary_rank
FROM employees e FULL OUTER JOIN departments d ON e.dept_id = d.dept_id
"""

DEPARTMENT_ROSTER_SQL = """
SELECT d.dept_id, d.name AS department, COUNT(e.emp_id)::BIGINT AS headcount,
       STRING_AGG(e.name, ', ' ORDER BY e.name) AS names
FROM departments d LEFT JOIN employees e ON e.dept_id = d.dept_id
GROUP BY d.dept_id, d.name
"""

DEPARTMENT_SALARY_SUMMARY_SQL = """
WITH tagged AS (
  SELECT d.dept_id, d.name AS department, e.emp_id, e.salary
  FROM departments d LEFT JOIN employees e ON e.dept_id = d.dept_id
  UNION ALL
  SELECT NULL, NULL, e.emp_id, e.salary FROM employees e
  WHERE e.dept_id IS NULL OR e.dept_id NOT IN (SELECT dept_id FROM departments)
)
SELECT dept_id, department, COUNT(emp_id)::BIGINT AS headcount, COUNT(salary)::BIGINT AS salaried,
       MIN(salary) AS min_salary, MAX(salary) AS max_salary, SUM(salary)::BIGINT AS total_salary,
       SUM(salary)::DOUBLE / NULLIF(COUNT(salary), 0) AS avg_salary
FROM tagged GROUP BY dept_id, department
"""

EMPLOYEES_WITHOUT_DEPARTMENT_SQL = """
SELECT e.emp_id, e.name, e.dept_id,
       CASE WHEN e.dept_id IS NULL THEN 'no_department_id' ELSE 'unknown_department' END AS reason
FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = e.dept_id)
"""

DEPARTMENTS_WITHOUT_EMPLOYEES_SQL = """
SELECT d.dept_id, d.name FROM departments d
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.dept_id = d.dept_id)
"""
