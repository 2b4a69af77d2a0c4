"""Tests for ingesting landing-zone JSON, unvalidated bars, and legacy lakes."""

import json

import numpy as np
import pandas as pd
import pytest
from barlake.operators.universe import build_dim
from barlake.sources.json_files import read_listing_folders
from tests.support import at, rows, symbol, table


def write_landing_file(folder, lines: list[str]) -> str:
    folder.mkdir()
    (folder / "part.json").write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


def test_listing_folders_with_different_schemas_are_unioned_by_name(spark, tmp_path):
    nyse = [symbol("BOTH", seq=2, share_class="x")]
    nasdaq = [
        symbol("BOTH", "XNAS", seq=1, cik="01"),
        symbol("007", "XNAS", seq=3, cik="02"),
    ]
    folders = [
        write_landing_file(tmp_path / name, list(map(json.dumps, records)))
        for name, records in {"nyse": nyse, "nasdaq": nasdaq, "closed": []}.items()
    ]
    dim = build_dim(read_listing_folders(spark, folders))

    assert dim.columns == [
        "ticker",
        "name",
        "primary_exchange",
        "type",
        "active",
        "cik",
    ]
    assert rows(dim, "ticker", "cik") == [("007", "02"), ("BOTH", None)]
