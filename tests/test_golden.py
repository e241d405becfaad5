"""Golden results: a constructed 660-posting input reproduces the known
result lines of the district count, degree count and district salary reports.

The input is made up for the test: per district, the number of postings, how
many carry an unparseable salary (面议), and the sums L and H (in thousands of
yuan) of the accepted lower and upper bounds. Accepted rows share L and H as
evenly as whole thousands allow.
"""

from pyspark.sql import functions as F

from postingflow.functions.text import result_line
from postingflow.operators.counts import count_by
from postingflow.operators.postings import normalize_salary, parse_postings
from postingflow.operators.salary import average_salary
from tests.helpers import line, messages

# district: (postings, rejected, L, H)
DISTRICTS = {
    "昌平": (48, 0, 537, 1002),
    "大兴": (4, 0, 20, 32),
    "房山": (4, 0, 32, 56),
    "门头沟": (4, 4, 0, 0),
    "丰台": (4, 0, 68, 80),
    "顺义": (19, 0, 304, 342),
    "朝阳": (99, 23, 1248, 1710),
    "石景山": (33, 0, 330, 660),
    "": (122, 0, 1401, 2407),
    "海淀": (323, 6, 4591, 7914),
}

# degree: postings
DEGREES = {"本科": 525, "大专": 119, "硕士": 12, "学历不限": 4}

# Known result lines of the district salary report.
SALARY_LINES = {
    "(昌平,11187.5,20875.0)",
    "(大兴,5000.0,8000.0)",
    "(房山,8000.0,14000.0)",
    "(门头沟,-1.0,-1.0)",
    "(丰台,17000.0,20000.0)",
    "(顺义,16000.0,18000.0)",
    "(朝阳,12605.828282828283,17272.49494949495)",
    "(石景山,10000.0,20000.0)",
    "(,11483.606557377048,19729.508196721312)",
    "(海淀,14213.603715170279,24501.529411764706)",
}

# Known result lines of the district and degree count reports.
AREA_LINES = {"(昌平,48)", "(大兴,4)", "(房山,4)", "(门头沟,4)", "(丰台,4)", "(顺义,19)", "(朝阳,99)", "(石景山,33)", "(,122)", "(海淀,323)"}
DEGREE_LINES = {"(大专,119)", "(学历不限,4)", "(硕士,12)", "(本科,525)"}


def golden_lines():
    degrees = [d for d, n in DEGREES.items() for _ in range(n)]
    out = []
    for area, (n, rejected, low, high) in DISTRICTS.items():
        m = n - rejected
        for i in range(m):
            lo = low // m + (1 if i < low % m else 0)
            hi = high // m + (1 if i < high % m else 0)
            out.append((area, f"{lo}千-{hi}千"))
        out += [(area, "面议")] * rejected
    return [line(area=a, salary=s, degree=degrees[i]) for i, (a, s) in enumerate(out)]


def test_golden_reports(spark):
    postings = parse_postings(messages(spark, golden_lines())).rows
    assert postings.count() == 660
    salaried = normalize_salary(postings).rows
    salary_lines = {r[0] for r in average_salary(salaried).select(result_line(F.col("area"), F.col("avg_min"), F.col("avg_max"))).collect()}
    assert salary_lines == SALARY_LINES
    area_lines = {r[0] for r in count_by(postings, "area").select(result_line(F.col("area"), F.col("n"))).collect()}
    assert area_lines == AREA_LINES
    degree_lines = {r[0] for r in count_by(postings, "degree").select(result_line(F.col("degree"), F.col("n"))).collect()}
    assert degree_lines == DEGREE_LINES
