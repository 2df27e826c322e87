"""Staff records: table loads, key checks, updates as new versions, joins and subqueries.

Reads ``employees``, ``departments`` and ``job_roles`` from ``data_dir``. Keys
are not enforced by the storage, so the jobs check them with queries; UPDATE
and DELETE are expressed as a new table written to a new location.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import scratch_path
from strata.sources.jdbc import read_ranges, write_table
from strata.sources.tables import read_table

EMPLOYEE_DDL = ("emp_id STRING, f_name STRING, l_name STRING, ssn STRING, b_date DATE, sex STRING, "
                "address STRING, job_id STRING, salary DECIMAL(10,2), manager_id STRING, dep_id STRING")
DEPARTMENT_DDL = "dept_id_dep STRING, dep_name STRING, manager_id STRING, loc_id STRING"
JOB_ROLE_DDL = "job_ident STRING, job_title STRING, min_salary DECIMAL(10,2), max_salary DECIMAL(10,2)"
STAFF_TABLES = {"employees": EMPLOYEE_DDL, "departments": DEPARTMENT_DDL, "job_roles": JOB_ROLE_DDL}


def employees(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The employee export as stored (keys not enforced)."""
    return read_table(spark, data_dir, "employees", *columns)


def departments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The department reference list."""
    return read_table(spark, data_dir, "departments", *columns)


def job_roles(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The job-role reference list."""
    return read_table(spark, data_dir, "job_roles", *columns)


def load_staff_tables(spark: SparkSession, data_dir: str, prefix: str = "staff",
                      location: str | None = None) -> dict[str, str]:
    """(Re)create the three staff tables with declared types and append the export rows.

    Each table is dropped and created afresh at a new location, so running the
    load again never appends a row twice. Returns the qualified table names.
    """
    base = location or scratch_path(spark, "staff-tables")
    names = {}
    for table, ddl in STAFF_TABLES.items():
        name = f"{prefix}_{table}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{base}/{table}'")
        source = read_table(spark, data_dir, table)
        target_cols = [f.name for f in spark.table(name).schema.fields]
        source.select(*target_cols).write.insertInto(name)
        names[table] = name
    return names


def employee_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The employee table as read back after loading the staff tables."""
    names = load_staff_tables(spark, data_dir)
    return spark.table(names["employees"])


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of declared keys, not-null rules, widths, salary ranges and references."""
    emp = employees(spark, data_dir, "emp_id", "f_name", "l_name", "address", "salary", "dep_id", "job_id",
                    "manager_id")
    dep = departments(spark, data_dir, "dept_id_dep", "dep_name")
    job = job_roles(spark, data_dir, "job_ident", "job_title", "min_salary", "max_salary")
    dep_keys = dep.select(F.col("dept_id_dep").alias("dep_id"), F.lit(True).alias("_dep_ok")).distinct()
    job_keys = job.select(F.col("job_ident").alias("job_id"), F.lit(True).alias("_job_ok")).distinct()
    emp_counts = emp.groupBy("emp_id").agg(F.count(F.lit(1)).alias("_copies"))
    mgr_keys = emp_counts.select(F.col("emp_id").alias("manager_id"), F.lit(True).alias("_mgr_ok"))
    checked = (emp.join(dep_keys, "dep_id", "left").join(job_keys, "job_id", "left")
               .join(mgr_keys, "manager_id", "left"))
    emp_row = checked.agg(
        F.count_if(F.col("salary").isNull()).alias("not_null_salary"),
        F.count_if(F.char_length("f_name") > 15).alias("width_f_name"),
        F.count_if(F.char_length("l_name") > 15).alias("width_l_name"),
        F.count_if(F.char_length("address") > 30).alias("width_address"),
        F.count_if(F.col("_dep_ok").isNull()).alias("fk_dep_id"),
        F.count_if(F.col("_job_ok").isNull()).alias("fk_job_id"),
        F.count_if(F.col("manager_id").isNotNull() & F.col("_mgr_ok").isNull()).alias("fk_manager_id"))
    pk_emp = emp_counts.agg(F.coalesce(F.sum(F.when(F.col("_copies") > 1, F.col("_copies"))), F.lit(0))
                            .cast("long").alias("pk_emp_id"))

    def dup_rows(df: DataFrame, key: str, name: str) -> DataFrame:
        c = df.groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
        return c.agg(F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).cast("long").alias(name))

    def rows_of(frame: DataFrame, table: str, names: list[str]) -> DataFrame:
        structs = [F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("constraint_name"),
                            F.col(n).cast("long").alias("violations")) for n in names]
        return frame.select(F.inline(F.array(*structs)))

    dep_row = dep.agg(F.count_if(F.char_length("dep_name") > 15).alias("width_dep_name"))
    job_row = job.agg(F.count_if(F.char_length("job_title") > 15).alias("width_job_title"),
                      F.count_if(F.col("min_salary") > F.col("max_salary")).alias("salary_range"))
    return (rows_of(pk_emp, "employees", ["pk_emp_id"])
            .unionByName(rows_of(emp_row, "employees", ["not_null_salary", "width_f_name", "width_l_name",
                                                        "width_address", "fk_dep_id", "fk_job_id",
                                                        "fk_manager_id"]))
            .unionByName(rows_of(dup_rows(dep, "dept_id_dep", "pk_dept_id_dep"), "departments", ["pk_dept_id_dep"]))
            .unionByName(rows_of(dep_row, "departments", ["width_dep_name"]))
            .unionByName(rows_of(dup_rows(job, "job_ident", "pk_job_ident"), "job_roles", ["pk_job_ident"]))
            .unionByName(rows_of(job_row, "job_roles", ["width_job_title", "salary_range"])))


def salary_cap_update(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cap salaries at the job role's maximum; the changed table is written as a new version."""
    emp = employees(spark, data_dir)
    caps = job_roles(spark, data_dir, "job_ident", "max_salary").withColumnRenamed("job_ident", "job_id")
    joined = emp.join(caps, "job_id", "left")
    over = F.coalesce(F.col("salary") > F.col("max_salary"), F.lit(False))
    updated = joined.select(*[F.when(over, F.col("max_salary")).otherwise(F.col("salary")).alias("salary")
                              if c == "salary" else F.col(c) for c in emp.columns], over.alias("capped"))
    target = out_dir or scratch_path(spark, "employees-capped")
    updated.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("emp_id", "job_id", "salary", "capped")


def delete_where(spark: SparkSession, data_dir: str, floor: float = 40000.00,
                 out_dir: str | None = None) -> DataFrame:
    """Remove rows where salary < floor is true; an unknown salary keeps its row."""
    emp = employees(spark, data_dir)
    kept = emp.filter(~F.coalesce(F.col("salary") < F.lit(floor).cast("decimal(10,2)"), F.lit(False)))
    target = out_dir or scratch_path(spark, "employees-deleted")
    kept.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("emp_id", "dep_id", "salary")


def department_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees with their department name and job title (three-table inner join)."""
    emp = employees(spark, data_dir, "emp_id", "f_name", "l_name", "dep_id", "job_id", "salary")
    dep = departments(spark, data_dir, "dept_id_dep", "dep_name")
    job = job_roles(spark, data_dir, "job_ident", "job_title")
    joined = (emp.join(dep, emp.dep_id == dep.dept_id_dep, "inner")
              .join(job, emp.job_id == job.job_ident, "inner"))
    return joined.select("emp_id", "f_name", "l_name", "dep_name", "job_title", "salary")


def department_outer_audit(spark: SparkSession, data_dir: str, born_after: str = "1980-01-01") -> DataFrame:
    """Full outer join of departments and their employees born after a date."""
    dep = departments(spark, data_dir, "dept_id_dep", "dep_name")
    emp = employees(spark, data_dir, "emp_id", "dep_id", "b_date")
    cond = (dep.dept_id_dep == emp.dep_id) & (emp.b_date > F.lit(born_after).cast("date"))
    return dep.join(emp, cond, "full").select("dept_id_dep", "dep_name", "emp_id", "b_date")


def department_headcount(spark: SparkSession, data_dir: str, large_at: int = 5) -> DataFrame:
    """Head count and mean salary per department, empty departments included."""
    dep = departments(spark, data_dir, "dept_id_dep", "dep_name")
    emp = employees(spark, data_dir, "emp_id", "dep_id", "salary")
    joined = dep.join(emp, dep.dept_id_dep == emp.dep_id, "left")
    agg = joined.groupBy("dept_id_dep", "dep_name").agg(
        F.count("emp_id").alias("headcount"), F.avg(F.col("salary").cast("double")).alias("avg_salary"))
    return agg.withColumn("large", F.col("headcount") >= large_at)


def role_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Head count and mean salary of every job role, those that nobody holds included."""
    held = employees(spark, data_dir, "job_id", "salary").groupBy("job_id").agg(
        F.count("*").alias("headcount"), F.avg(F.col("salary").cast("double")).alias("avg_salary"))
    roles = job_roles(spark, data_dir, "job_ident", "job_title")
    return held.join(roles, held.job_id == roles.job_ident, "right").select(
        "job_ident", "job_title", F.coalesce("headcount", F.lit(0)).cast("long").alias("headcount"), "avg_salary")


def thin_teams(spark: SparkSession, data_dir: str, fewer_than: int = 4) -> DataFrame:
    """Teams (one job role within one department) with few employees, and their mean salary."""
    teams = employees(spark, data_dir, "dep_id", "job_id", "salary").groupBy("dep_id", "job_id").agg(
        F.count(F.lit(1)).alias("num_employees"), F.avg(F.col("salary").cast("double")).alias("avg_salary"))
    return teams.filter(F.col("num_employees") < fewer_than)


def employee_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee with the name of their manager, NULL where the manager is missing or unknown."""
    emp = employees(spark, data_dir, "emp_id", "f_name", "l_name", "manager_id")
    managers = employees(spark, data_dir, "emp_id", "f_name", "l_name").select(
        F.col("emp_id").alias("manager_id"), F.col("f_name").alias("manager_f_name"),
        F.col("l_name").alias("manager_l_name"))
    return emp.join(managers, "manager_id", "left").select("emp_id", "f_name", "l_name", "manager_id",
                                                           "manager_f_name", "manager_l_name")


def engineer_staff(spark: SparkSession, data_dir: str, word: str = "engineer") -> DataFrame:
    """Employees whose job title contains a word in any case, found by an IN subquery.

    Written in SQL over the two tables passed as DataFrame arguments (no global
    view names), with the word as a bound parameter; Spark plans the IN
    subquery as a left semi join.
    """
    emp = employees(spark, data_dir, "emp_id", "job_id", "salary")
    roles = job_roles(spark, data_dir, "job_ident", "job_title")
    return spark.sql(
        "SELECT emp_id, job_id, salary FROM {emp} "
        "WHERE job_id IN (SELECT job_ident FROM {roles} WHERE lower(job_title) LIKE :pattern)",
        args={"pattern": f"%{word.lower()}%"}, emp=emp, roles=roles)


def top_earners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees whose salary equals the highest salary, ties kept."""
    emp = employees(spark, data_dir, "emp_id", "f_name", "l_name", "salary")
    top = emp.agg(F.max("salary").alias("salary"))
    return emp.join(top, "salary", "left_semi").select("emp_id", "f_name", "l_name", "salary")


def name_and_age(spark: SparkSession, data_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    """Formatted names, whole-year age at ``as_of`` and days until the birthday in that year."""
    day = dt.date.fromisoformat(as_of)
    emp = employees(spark, data_dir, "emp_id", "f_name", "l_name", "b_date")
    full = F.concat(F.col("f_name"), F.lit(" "), F.upper("l_name"))
    b = F.col("b_date")
    before_birthday = (F.month(b) > day.month) | ((F.month(b) == day.month) & (F.dayofmonth(b) > day.day))
    age = F.year(F.lit(day)) - F.year(b) - F.when(before_birthday, 1).otherwise(0)
    # Day (d - 1) after the 1st of the month: 29 February becomes 1 March in common years.
    birthday = F.date_add(F.make_date(F.lit(day.year), F.month(b), F.lit(1)), F.dayofmonth(b) - 1)
    return emp.select("emp_id", full.alias("full_name"),
                      F.upper(F.concat(F.substring("f_name", 1, 1), F.substring("l_name", 1, 1))).alias("initials"),
                      F.char_length(full).alias("name_length"), age.cast("int").alias("age"),
                      F.datediff(birthday, F.lit(day)).alias("days_to_review"))


def manager_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manager ids named in employees or departments: mentions (UNION ALL) and whether known."""
    emp = employees(spark, data_dir, "emp_id", "manager_id")
    dep = departments(spark, data_dir, "manager_id")
    stacked = emp.select("manager_id").unionAll(dep.select("manager_id")).filter(F.col("manager_id").isNotNull())
    counts = stacked.groupBy("manager_id").agg(F.count(F.lit(1)).alias("mentions"))
    known = emp.select(F.col("emp_id").alias("manager_id")).distinct().withColumn("known", F.lit(True))
    return counts.join(known, "manager_id", "left").select(
        "manager_id", "mentions", F.coalesce(F.col("known"), F.lit(False)).alias("known"))


def jdbc_round_trip(spark: SparkSession, data_dir: str, url: str, properties: dict | None = None,
                    partitions: int = 4) -> DataFrame:
    """Write employees and departments to a database over JDBC and read them back in ranges.

    The employee read is split into ``partitions`` parallel range queries on a
    numeric row key. ``url`` names an existing database.
    """
    emp = employees(spark, data_dir, "emp_id", "dep_id", "salary", "b_date")
    write_table(emp.withColumn("row_key", F.monotonically_increasing_id()), url, "staff_employees", properties)
    write_table(departments(spark, data_dir), url, "staff_departments", properties)
    back = read_ranges(spark, url, "staff_employees", "row_key", partitions, properties)
    return back.select("emp_id", "dep_id", F.col("salary").cast("decimal(10,2)"), "b_date")


# Reference SQL (DuckDB).

EMPLOYEE_LOAD_SQL = "SELECT * FROM employees"

CONSTRAINT_REPORT_SQL = """
SELECT * FROM (VALUES
  ('employees', 'pk_emp_id', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM employees GROUP BY emp_id HAVING count(*) > 1))),
  ('employees', 'not_null_salary', (SELECT count(*) FROM employees WHERE salary IS NULL)),
  ('employees', 'width_f_name', (SELECT count(*) FROM employees WHERE length(f_name) > 15)),
  ('employees', 'width_l_name', (SELECT count(*) FROM employees WHERE length(l_name) > 15)),
  ('employees', 'width_address', (SELECT count(*) FROM employees WHERE length(address) > 30)),
  ('employees', 'fk_dep_id', (SELECT count(*) FROM employees e WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id_dep = e.dep_id))),
  ('employees', 'fk_job_id', (SELECT count(*) FROM employees e WHERE NOT EXISTS (SELECT 1 FROM job_roles j WHERE j.job_ident = e.job_id))),
  ('employees', 'fk_manager_id', (SELECT count(*) FROM employees e WHERE manager_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees m WHERE m.emp_id = e.manager_id))),
  ('departments', 'pk_dept_id_dep', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM departments GROUP BY dept_id_dep HAVING count(*) > 1))),
  ('departments', 'width_dep_name', (SELECT count(*) FROM departments WHERE length(dep_name) > 15)),
  ('job_roles', 'pk_job_ident', (SELECT coalesce(sum(c), 0) FROM (SELECT count(*) c FROM job_roles GROUP BY job_ident HAVING count(*) > 1))),
  ('job_roles', 'width_job_title', (SELECT count(*) FROM job_roles WHERE length(job_title) > 15)),
  ('job_roles', 'salary_range', (SELECT count(*) FROM job_roles WHERE min_salary > max_salary))
) t(table_name, constraint_name, violations)
"""

SALARY_CAP_UPDATE_SQL = """
SELECT e.emp_id, e.job_id,
  CASE WHEN e.salary > j.max_salary THEN j.max_salary ELSE e.salary END AS salary,
  coalesce(e.salary > j.max_salary, false) AS capped
FROM employees e LEFT JOIN job_roles j ON j.job_ident = e.job_id
"""

DELETE_WHERE_SQL = "SELECT emp_id, dep_id, salary FROM employees WHERE NOT coalesce(salary < 40000.00, false)"

DEPARTMENT_ROSTER_SQL = """
SELECT e.emp_id, e.f_name, e.l_name, d.dep_name, j.job_title, e.salary
FROM employees e JOIN departments d ON e.dep_id = d.dept_id_dep JOIN job_roles j ON e.job_id = j.job_ident
"""

DEPARTMENT_OUTER_AUDIT_SQL = """
SELECT d.dept_id_dep, d.dep_name, e.emp_id, e.b_date
FROM departments d FULL OUTER JOIN employees e ON d.dept_id_dep = e.dep_id AND e.b_date > DATE '1980-01-01'
"""

DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.dept_id_dep, d.dep_name, count(e.emp_id)::BIGINT AS headcount, avg(e.salary::DOUBLE) AS avg_salary,
       count(e.emp_id) >= 5 AS large
FROM departments d LEFT JOIN employees e ON d.dept_id_dep = e.dep_id GROUP BY 1, 2
"""

ROLE_STAFFING_SQL = """
SELECT job_ident, job_title, count(emp_id)::BIGINT AS headcount, avg(salary::DOUBLE) AS avg_salary
FROM employees RIGHT JOIN job_roles ON job_id = job_ident GROUP BY job_ident, job_title
"""

THIN_TEAMS_SQL = """
SELECT dep_id, job_id, count(*)::BIGINT AS num_employees, avg(salary::DOUBLE) AS avg_salary
FROM employees GROUP BY dep_id, job_id HAVING count(*) < 4
"""

EMPLOYEE_MANAGERS_SQL = """
SELECT e.emp_id, e.f_name, e.l_name, e.manager_id, m.f_name AS manager_f_name, m.l_name AS manager_l_name
FROM employees e LEFT JOIN employees m ON e.manager_id = m.emp_id
"""

ENGINEER_STAFF_SQL = """
SELECT emp_id, job_id, salary FROM employees
WHERE job_id IN (SELECT job_ident FROM job_roles WHERE lower(job_title) LIKE '%engineer%')
"""

TOP_EARNERS_SQL = """
SELECT emp_id, f_name, l_name, salary FROM employees WHERE salary = (SELECT max(salary) FROM employees)
"""

NAME_AND_AGE_SQL = """
SELECT emp_id, f_name || ' ' || upper(l_name) AS full_name,
  upper(left(f_name, 1) || left(l_name, 1)) AS initials,
  length(f_name || ' ' || upper(l_name))::INT AS name_length,
  (2025 - year(b_date) - CASE WHEN month(b_date) > 1 OR (month(b_date) = 1 AND day(b_date) > 1) THEN 1 ELSE 0 END)::INT AS age,
  datediff('day', DATE '2025-01-01', make_date(2025, month(b_date), 1) + (day(b_date) - 1) * INTERVAL 1 DAY)::INT AS days_to_review
FROM employees
"""

MANAGER_IDS_SQL = """
WITH s AS (SELECT manager_id FROM employees WHERE manager_id IS NOT NULL
           UNION ALL SELECT manager_id FROM departments WHERE manager_id IS NOT NULL)
SELECT manager_id, count(*)::BIGINT AS mentions, manager_id IN (SELECT emp_id FROM employees) AS known
FROM s GROUP BY manager_id
"""
