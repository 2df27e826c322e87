import pytest

from strata.plans import hr
from tests.oracle import assert_matches_sql

CASES = [
    (hr.thin_teams, hr.THIN_TEAMS_SQL, "dep_id:string,job_id:string,num_employees:bigint,avg_salary:double"),
    (hr.employee_managers, hr.EMPLOYEE_MANAGERS_SQL,
     "emp_id:string,f_name:string,l_name:string,manager_id:string,manager_f_name:string,manager_l_name:string"),
    (hr.employee_load, hr.EMPLOYEE_LOAD_SQL,
     "emp_id:string,f_name:string,l_name:string,ssn:string,b_date:date,sex:string,address:string,"
     "job_id:string,salary:decimal(10,2),manager_id:string,dep_id:string"),
    (hr.constraint_report, hr.CONSTRAINT_REPORT_SQL, "table_name:string,constraint_name:string,violations:bigint"),
    (hr.salary_cap_update, hr.SALARY_CAP_UPDATE_SQL,
     "emp_id:string,job_id:string,salary:decimal(10,2),capped:boolean"),
    (hr.delete_where, hr.DELETE_WHERE_SQL, "emp_id:string,dep_id:string,salary:decimal(10,2)"),
    (hr.department_roster, hr.DEPARTMENT_ROSTER_SQL,
     "emp_id:string,f_name:string,l_name:string,dep_name:string,job_title:string,salary:decimal(10,2)"),
    (hr.department_outer_audit, hr.DEPARTMENT_OUTER_AUDIT_SQL,
     "dept_id_dep:string,dep_name:string,emp_id:string,b_date:date"),
    (hr.department_headcount, hr.DEPARTMENT_HEADCOUNT_SQL,
     "dept_id_dep:string,dep_name:string,headcount:bigint,avg_salary:double,large:boolean"),
    (hr.engineer_staff, hr.ENGINEER_STAFF_SQL, "emp_id:string,job_id:string,salary:decimal(10,2)"),
    (hr.top_earners, hr.TOP_EARNERS_SQL, "emp_id:string,f_name:string,l_name:string,salary:decimal(10,2)"),
    (hr.name_and_age, hr.NAME_AND_AGE_SQL,
     "emp_id:string,full_name:string,initials:string,name_length:int,age:int,days_to_review:int"),
    (hr.manager_ids, hr.MANAGER_IDS_SQL, "manager_id:string,mentions:bigint,known:boolean"),
]


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hr_matches_reference_sql(spark, data_root, folder, fn, sql, schema):
    d = f"{data_root}/{folder}"
    assert_matches_sql(fn(spark, d), d, sql, schema)


def test_reload_adds_no_row_twice(spark, sf_dir):
    first = hr.employee_load(spark, sf_dir).count()
    second = hr.employee_load(spark, sf_dir).count()
    assert first == second == hr.employees(spark, sf_dir).count()


def test_age_counts_birthday_on_the_day(spark):
    import datetime as dt
    # Made-up staff rows covering a birthday on the reference day and 29 February.
    rows = [("a", "Ann", "Lee", dt.date(2000, 1, 1)), ("b", "Bo", "Ng", dt.date(2000, 1, 2)),
            ("c", "Cy", "Oz", dt.date(2004, 2, 29)), ("d", "Di", "Po", None)]
    df = spark.createDataFrame(rows, "emp_id string, f_name string, l_name string, b_date date")
    import tempfile
    d = tempfile.mkdtemp(prefix="hr-age-")
    df.write.parquet(f"{d}/employees.parquet")
    got = {r["emp_id"]: (r["age"], r["days_to_review"]) for r in hr.name_and_age(spark, d).collect()}
    assert got == {"a": (25, 0), "b": (24, 1), "c": (20, 59), "d": (None, None)}
