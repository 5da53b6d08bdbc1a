"""Shared CLI option types, annotated with their help text."""

from typing import Annotated

LandingPath = Annotated[
    str,
    "a folder with one subfolder of CSV files per batch, or a landing table (*.parquet)",
]
InputPath = Annotated[
    str,
    "Parquet data (*.parquet), or CSV with a header, whose column types are inferred",
]
BronzePath = Annotated[str, "the folder of the bronze layer"]
SilverPath = Annotated[str, "the folder of the silver layer"]
GoldPath = Annotated[str, "the folder of the gold layer"]
OutputPath = Annotated[str, "the folder to write to"]
TablePath = Annotated[str, "the folder of a versioned table"]
DatasetPath = Annotated[
    str, "a dataset folder with one Parquet file or folder per table"
]
Incremental = Annotated[
    bool, "apply only the changed sales lines to gold, instead of overwriting it"
]
Multiline = Annotated[
    bool, "let quoted text in CSV span lines, and fail on a quote that is left open"
]
