"""Name repair and reading uploaded CSV lines."""

from pyspark.sql import functions as F

from tablewright.functions.names import clean_name, mangle_repeats, unique_names


def test_clean_name():
    assert clean_name(" unit_price ") == "Unit Price"
    assert clean_name("o'neil x2y") == "O'Neil X2Y"
    assert clean_name("﻿a\tb") == "﻿A B"


def test_unique_and_mangled_names():
    assert unique_names(["a", "A", "a_1", "b"]) == ["a", "A_1", "a_1_1", "b"]
    assert mangle_repeats(["x", "", "x", "x"]) == ["x", "Unnamed: 1", "x.1", "x.2"]
