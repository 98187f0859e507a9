import re

from tidemark.llm.quality import apply_quality_rules, good_documents

BLANK = "\x20\x09\x0a\x0b\x0c\x0d"


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines, seen, again = text.split("\n"), set(), 0
    for line in lines:
        if line.strip(BLANK):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(repeated)


def prose(seed, words=120):
    return " ".join(f"w{(seed * 7919 + i * i * 31) % 5003}" for i in range(words))


TEXTS = [
    None,
    "",
    " \n\t ",
    "one two three one two three one two",
    "a b a b a b a b",
    "x y   z\r\n\r\nsame line\nsame line\n same line",
    "é" * 40 + " # * $ 5% && || <b>",
    "a a a a a",
    " ".join(["spam ham eggs"] * 60),
    "\x1f unit \x0b separator \x85 next",
]


def test_measures_equal_a_plain_count(spark):
    rows = [(i, text, "en", "s") for i, text in enumerate(TEXTS)]
    got = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert tuple(row[1:6]) == by_hand(TEXTS[row.doc_id]), TEXTS[row.doc_id]
        assert row.base_failed and not row.kept


def test_limits_follow_the_group_and_keep_its_usual_documents(spark):
    # Made-up rows: source "m" writes in formulas, source "p" in prose.
    rows = [(i, prose(i), "en", "p", 1) for i in range(300)]
    rows += [(1000 + i, prose(i).replace(" ", " $ ", 60), "en", "m", 1) for i in range(300)]
    rows += [(2000, prose(9).replace(" ", " $ ", 60), "en", "p", 1), (2001, prose(5), None, None, 1), (2001, prose(5), None, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int")
    got = {(r.doc_id, r.kept) for r in apply_quality_rules(docs).collect()}
    assert got == {(r[0], r[0] != 2000) for r in rows}


def test_repeated_lines_are_measured_against_all_lines(spark):
    # Made-up documents: in the last one 29 of 70 lines repeat the short one before.
    texts = [prose(i) for i in range(300)]
    texts.append("\n".join([*(prose(1000 + i, 20) for i in range(40)), *["read more"] * 30]))
    docs = spark.createDataFrame([(i, text, "en", "p") for i, text in enumerate(texts)], "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in apply_quality_rules(docs).collect()}
    assert not got[300].base_failed and [i for i, r in got.items() if not r.kept] == [300]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    assert apply_quality_rules(docs).count() == 0


def test_each_row_has_its_own_verdict(spark):
    good = " ".join(f"word{i}" for i in range(80))
    rows = [(None, good, "en", "s", "x"), (None, "short", "en", "s", "x"), (1, good, None, None, "y"), (1, "a a a " * 40, None, None, "y"), (2, None, "en", "s", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words string")
    kept = good_documents(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[2]], key=str)
