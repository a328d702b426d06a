"""Round trips through delimited text written to a fresh folder."""

import os
import tempfile

from quarry.sources import tables


def test_declared_and_untyped_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "wine.csv")
    with open(path, "w") as f:
        f.write("7.4;0.7;5\n7.8;NA;6\n")
    typed = tables.read_delimited(spark, path, "a double, b double, q double", sep=";")
    assert [tuple(r) for r in typed.collect()] == [(7.4, 0.7, 5.0), (7.8, None, 6.0)]
    raw = tables.read_untyped(spark, path, ["x", "y", "z"], sep=";")
    assert raw.dtypes == [("x", "string"), ("y", "string"), ("z", "string")]


def test_inferred_header_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "f.csv")
    with open(path, "w") as f:
        f.write("Year,Carrier,Delay\n2024,AA,NA\n2025,BB,12\n")
    df = tables.read_delimited(spark, path, header=True, infer=True)
    assert dict(df.dtypes) == {"Year": "int", "Carrier": "string", "Delay": "string"}


def test_labelled_lines_keep_quotes_and_join_fields(spark):
    folder = tempfile.mkdtemp(prefix="txt-")
    path = os.path.join(folder, "msgs.txt")
    with open(path, "w") as f:
        # made-up messages for the test
        f.write('ham\t"Hello there\n spam \tWin\tnow\nnolabel\n')
    rows = tables.labelled_lines(tables.read_lines(spark, path)).collect()
    assert [tuple(r) for r in rows] == [("ham", '"Hello there'), ("spam", "Win now"), ("nolabel", "")]


def test_numeric_vectors(spark):
    folder = tempfile.mkdtemp(prefix="txt-")
    path = os.path.join(folder, "iris.txt")
    with open(path, "w") as f:
        f.write("5.1,3.5,1.4,0.2,setosa\n6.0,x,4.0,1.0,versicolor\n")
    lines = tables.read_lines(spark, path)
    got = [tuple(r) for r in tables.numeric_vectors(lines, ",").collect()]
    assert got == [([5.1, 3.5, 1.4, 0.2], "setosa"), ([6.0, None, 4.0, 1.0], "versicolor")]
    first = [r.values for r in tables.numeric_vectors(lines, ",", first=2).collect()]
    assert first == [[5.1, 3.5], [6.0, None]]
