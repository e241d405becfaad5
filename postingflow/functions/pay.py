"""Every crawled pay format: yuan bounds, the period they are paid for, payments per year.

White space anywhere, a leading 约 ("about") and dashes at the end mean
nothing. What is left must read ``LOW-HIGH``, then optionally ``/天`` (a day) or ``/年``
(a year), then optionally ``·N薪`` (N payments a year). A bound without a
unit takes the other's: ``1-2万`` is 10,000 to 20,000 yuan a month. Where both
lack one, and for any other text, there is no pay to read.

Where ``functions.salary`` accepts a text this gives the same bounds; it only reads more of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Pay units and the yuan they stand for.
UNIT_YUAN = {"千": 1000.0, "K": 1000.0, "k": 1000.0, "万": 10000.0, "元": 1.0}
#: What follows the range, and the period it stands for; a month without either.
PERIODS = {"/天": "day", "/年": "year"}

_CUT = "\x1f"
_BOUND = r"([0-9]+(?:\.[0-9]+)?)([千Kk万元]?)"
_TERMS = rf"^{_BOUND}-{_BOUND}(/天|/年)?(?:·([0-9]{{1,2}})薪)?\z"


def pay_terms(salary: Column) -> Column:
    """``pay_min, pay_max, pay_period, payments`` of a pay text, as one struct; null if unreadable.

    ``payments`` is null where the text does not name it. Bounds are neither reordered nor converted to another period.
    """
    text = F.regexp_replace(F.regexp_replace(salary, r"(?U)\s+", ""), r"^约|-+\z", "")
    yuan = F.create_map(*[F.lit(x) for pair in UNIT_YUAN.items() for x in pair])

    def read(part: Column) -> Column:
        def bound(number: int, unit: int, other: int) -> Column:
            return part[number].cast("double") * yuan[F.when(part[unit] == "", part[other]).otherwise(part[unit])]

        period = F.coalesce(*[F.when(part[4] == sign, name) for sign, name in PERIODS.items()], F.lit("month"))
        return F.struct(bound(0, 1, 3).alias("pay_min"), bound(2, 3, 1).alias("pay_max"), period.alias("pay_period"),
                        F.when(part[5] != "", part[5].cast("int")).alias("payments"))

    # One match per text gives its six parts; a text that does not match stays in one piece.
    parts = F.split(F.regexp_replace(text, _TERMS, _CUT.join(f"${i}" for i in range(1, 7))), _CUT)
    readable = F.filter(F.array(parts), lambda part: (F.size(part) == 6) & ((part[1] != "") | (part[3] != "")))
    return F.get(F.transform(readable, read), F.lit(0))
