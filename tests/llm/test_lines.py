"""Boilerplate lines against plain counting, on pages made up for the test."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from itinera.llm import lines as m


def plain(rows, ratio, least):
    pages = defaultdict(set)
    for _, host, text in rows:
        if text is not None and not ("copied page" in text and text[-2:] != "\n0"):
            pages[host].add(text)
    boiler = {}
    for host, texts in pages.items():
        counts = defaultdict(int)
        for text in texts:
            for line in {x.strip(" ") for x in text.split("\n")} - {""}:
                counts[line] += 1
        boiler[host] = {x for x, n in counts.items() if n >= least and n > ratio * len(texts)}
    out = []
    for i, host, text in rows:
        if text is not None:
            text = "\n".join(x for x in text.split("\n") if x.strip(" ") not in boiler[host])
        out.append((i, text))
    return sorted(out)


def test_equals_plain_counting(spark, monkeypatch):
    rng = random.Random(9)
    body = lambda: " ".join(rng.choice("ab cd ef gh".split()) for _ in range(30)) + str(rng.random())
    rows = [(i, rng.choice(["a", "a", "b", None]), "\n".join([rng.choice(["Menu", " Menu", "", "Home"]), body(), body(), "end"]))
            for i in range(200)]
    rows += [(900 + i, "a", "copied line\nand another") for i in range(50)]
    rows += [(1000 + i, "b", f"same long line of a copied page\n{i}") for i in range(50)]
    rows += [(2000, "a", None), (2001, None, ""), (2002, "rare", "Menu\nonly")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("n_dropped", F.lit("x"))
    for most in (500_000, 0):
        monkeypatch.setattr(m, "BROADCAST_LINES", most)
        got = m.drop_boilerplate(docs, F.col("source"), ratio=0.2).collect()
        assert sorted((r.doc_id, r.text) for r in got) == plain(rows, 0.2, m.LEAST_PAGES)
    assert m.line_report(docs.limit(0)).count() == 0


def test_short_pages_lose_their_boilerplate_and_copies_stay(spark):
    rng = random.Random(4)
    body = lambda n: " ".join(str(rng.random()) for _ in range(n))
    menu = "Home | News | Contact | About this site"
    rows = [(i, f"{menu}\n{body(9)}") for i in range(40)] + [(50, f"{menu}\nShort."), (51, menu)]
    lines = [body(4) for _ in range(12)]
    for i in range(100, 140):  # one page copied 40 times, each time with another line changed
        changed = list(lines)
        changed[i % 12] = body(4)
        rows.append((i, "\n".join(changed)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("site"))
    got = {r.doc_id: r.text for r in m.line_report(docs).collect()}
    assert got == {i: text.removeprefix(menu).removeprefix("\n") for i, text in rows}


def test_small_hosts_lose_their_menu(spark):
    rng = random.Random(6)
    rows = [(host * 100 + i, str(host), f"Home | About {host}\n" + " ".join(str(rng.random()) for _ in range(9)))
            for host in range(1, 11) for i in range(host)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = {r.doc_id: r.text for r in m.line_report(docs).collect()}
    assert got == {i: text if host == "1" else text.split("\n")[1] for i, host, text in rows}


def test_near_copies_count_once(spark):
    """Nine tenths of the pages that share four fifths of their characters with another are found."""
    rng = random.Random(8)
    line = lambda: " ".join(str(rng.random())[2:9] for _ in range(rng.randint(2, 12)))
    pages = []
    for _ in range(30):
        page = [line() for _ in range(12)]
        for _ in range(4):
            changed = list(page)
            for at in rng.sample(range(12), rng.randint(1, 2)):
                changed[at] = line()
            pages.append(changed)
    size = lambda lines: sum(map(len, lines))
    group = list(range(len(pages)))
    for i, a in enumerate(pages):
        for j, b in enumerate(pages[:i]):
            if size(set(a) & set(b)) >= m.ALIKE * max(size(a), size(b)):
                group = [group[j] if x == group[i] else x for x in group]
    docs = spark.createDataFrame([("x", "\n".join(p)) for p in pages], "host string, text string")
    found = m._copies(m._pages(docs, F.col("host"), "text")).count()
    assert 0.9 * (len(pages) - len(set(group))) <= found <= len(pages) - len(set(group))
