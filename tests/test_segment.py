"""Segmentation: documented token cases, the ambiguous cut, and a brute-force
check of the best cut on random dictionaries (all text made up for the test)."""

from fractions import Fraction


from hypothesis import given, settings
from hypothesis import strategies as st

from postingflow.functions.segment import Dictionary, segment

ORACLE_WORDS = "计算机软件 学历教育 数据分析 工程师 实习生 互联网 开发 高级 后端 爬虫 北京 讲师 研发 少儿 编程 教师 学校".split()


def oracle_dictionary():
    words = {w: 100 for w in ORACLE_WORDS}
    return Dictionary.build(words, sum(words.values()), 100)


def test_documented_token_cases():
    d = oracle_dictionary()
    cases = [
        ("Python开发工程师", "计算机软件", ["Python", "开发", "工程师", "计算机软件"]),
        ("C++/Python讲师", "学校/学历教育", ["C", "++/", "Python", "讲师", "学校", "/", "学历教育"]),
        ("Python研发 (MJ000115)", "互联网", ["Python", "研发", " (", "MJ000115", ")", "互联网"]),
        ("高级Python", "IT", ["高级", "PythonIT"]),
        ("开发开发", "甲乙", ["开发", "开发", "甲", "乙"]),
    ]
    for name, kind, want in cases:
        assert segment(name + kind, d) == want


def test_ambiguous_cut_prefers_best_product():
    words = {"研究": 100, "研究生": 20, "生命": 80, "命": 5, "起源": 30}
    d = Dictionary.build(words, sum(words.values()), 5)
    assert segment("研究生命起源", d) == ["研究", "生命", "起源"]


def test_exact_tie_prefers_longer_first_piece():
    # 6/100 == 20/100 * 30/100: the one-piece cut wins the tie
    words = {"甲乙": 6, "甲": 20, "乙": 30, "丙": 44}
    d = Dictionary.build(words, 100, 6)
    assert segment("甲乙", d) == ["甲乙"]


def all_cuts(run, d):
    if not run:
        yield []
        return
    for length in range(1, len(run) + 1):
        piece = run[:length]
        if piece in d.freq or length == 1:
            for rest in all_cuts(run[length:], d):
                yield [piece, *rest]


def weight(cut, d):
    w = Fraction(1)
    for p in cut:
        w *= Fraction(d.freq.get(p, d.min_freq), d.total)
    return w


def brute_force(run, d):
    best = None
    for cut in all_cuts(run, d):
        if best is None:
            best = cut
            continue
        a, b = weight(cut, d), weight(best, d)
        if a > b or (a == b and [len(p) for p in cut] > [len(p) for p in best]):
            best = cut
    return best


CHARS = "甲乙丙丁戊己"


@settings(max_examples=200, deadline=None)
@given(
    words=st.dictionaries(st.text(alphabet=CHARS, min_size=1, max_size=3), st.integers(1, 9), min_size=1, max_size=8),
    text=st.text(alphabet=CHARS, min_size=1, max_size=7),
)
def test_dp_matches_brute_force(words, text):
    d = Dictionary.build(words, sum(words.values()), min(words.values()))
    assert segment(text, d) == brute_force(text, d)


@settings(max_examples=100, deadline=None)
@given(text=st.text(min_size=0, max_size=30))
def test_tokens_concatenate_back(text):
    d = oracle_dictionary()
    assert "".join(segment(text, d)) == text
