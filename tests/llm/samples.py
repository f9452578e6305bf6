"""Small documents, made up for the tests, with the oddities that corpora have."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block string, row string"


def texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = [a + b for a in ("ka", "Lo", "mi", "né", "x") for b in ("ra", "tu", "s.", "", "Z")]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = prose(40)
    first = prose(300)
    near = first.split(" ")
    near[150] = "changed"
    return [
        None, "", " \t\n ", "one", "one", "ONE", first, first, " ".join(near), f"{prose(30)} {shared} {prose(20)}", f"{shared}\n\n{prose(5)}",
        f"{prose(9)}  {shared}", f"{shared} {shared}", f"{prose(3)}\x0b{prose(3)}\x00{prose(3)}\x1c{prose(2)}", "ab " * 60, "ab " * 60, "a" * 5_000,
        prose(20_000), "日本語 テキスト 👍🏽 é", "non breaking　spaces  here", "<|endoftext|> and <| turn |> \\", prose(12), prose(13), prose(14),
        "THE SAME LINE!!\n" * 30,
    ]


def documents(spark):
    """The texts in reversed order of id, one row repeated, one without an id; with columns named like internal ones."""
    made = texts()
    rows = [(i, t, None, None, len(t or ""), "clash", None) for i, t in enumerate(made)]
    return spark.createDataFrame([*reversed(rows), rows[6], (None, made[6], None, None, None, None, None)], SCHEMA).repartition(3)


def rows(docs) -> list[tuple[int | None, str | None]]:
    return [(r[0], r[1]) for r in docs.select("doc_id", "text").collect()]


def found(df, *columns) -> list[tuple]:
    """Rows in one order, nulls first."""
    return in_order([tuple(r) for r in df.select(*columns).collect()])


def in_order(items: list[tuple]) -> list[tuple]:
    return sorted(items, key=lambda r: [(x is not None, x if not isinstance(x, (list, dict)) else str(x)) for x in r])
