"""Small hand-made inputs shared by the tests (paths and metrics are made up)."""

ENTITY_HEADER = [
    "Kind", "File", "LongName", "CountLineCode", "CountLine", "CountLineComment",
    "AvgCyclomatic", "AvgEssential", "MaxNesting", "Cyclomatic", "Essential",
]

# Eight entity rows: a doubled-backslash path, a junk comment count, a hidden
# directory, a file at the top, two functions, a class and a struct.
ENTITY_ROWS = [
    ["Code File", "/home/dev/proj/core/io/a.c", "a", "100", "160", "20", "2", "1", "", "", ""],
    ["Code File", "/home/dev/proj/core\\\\b.c", "b", "50", "50", "0", "4", "2", "", "", ""],
    ["Header File", "/home/dev/proj/top.h", "top", "10", "12", "n/a", "0", "0", "", "", ""],
    ["Code File", "/home/dev/proj/.ci/x.c", "x", "7", "7", "0", "1", "1", "", "", ""],
    ["Public Function", "/home/dev/proj/core/io/a.c", "f", "30", "40", "5", "", "", "2", "2.5", "1"],
    ["Public Function", "/home/dev/proj/core/io/a.c", "g", "20", "25", "", "", "", "3", "3.5", "1"],
    ["Abstract Class", "/home/dev/proj/core/io/a.c", "C", "60", "70", "8", "", "", "", "", ""],
    ["Struct", "/home/dev/proj/core/io/a.c", "S", "5", "6", "0", "", "", "", "", ""],
]

PREFIX = "/home/dev/proj"

LINECOUNT_ROWS = [
    ("C", "/home/dev/proj/core/a.c", 10, 20, 100),
    ("C", "/home/dev/proj/core/b.c", 0, 0, 50),
    ("Python", "/home/dev/proj/tool/t.py", 5, 5, 40),
    ("YAML", "/home/dev/proj/e.yml", 0, 0, 0),
    ("SUM", "", 15, 25, 190),
]
LINECOUNT_SCHEMA = "language string, filename string, blank bigint, comment bigint, code bigint"

HISTORY_ROWS = [
    ("2024-01-01", 100.0, 1.0, 5.0),
    ("2024-01-03", 90.0, 4.0, 7.0),
    ("2024-01-02", 130.0, 3.0, 6.0),
    ("2024-01-04", 130.0, 2.0, 6.0),
]
HISTORY_SCHEMA = "date string, CountLineCode double, AvgCyclomatic double, PmdCloneRatio double"


def entity_frame(spark):
    from codeplume.sources.tables import conform_entities

    schema = ", ".join(f"{c} string" for c in ENTITY_HEADER)
    return conform_entities(spark.createDataFrame([tuple(r) for r in ENTITY_ROWS], schema))


def entity_csv(path):
    import csv

    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(ENTITY_HEADER)
        w.writerows(ENTITY_ROWS)
    return str(path)
