"""Licence statements in wordings that are no templates themselves. All texts
are made up for the tests."""

from __future__ import annotations

import pytest

from shelfrank.llm import licenses

STATED = {
    "This project is licensed under the MIT License.": ["MIT"],
    "Code: MIT. It is released under the MIT licence, see LICENSE": ["MIT"],
    "// SPDX-License-Identifier: MIT": ["MIT"],
    "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL"],
    "SPDX-License-Identifier: Apache-2.0": ["Apache"],
    "This program is licensed under the GNU General Public License, version 3": ["GPL"],
    "You can redistribute it under the terms of the GNU Lesser General Public License as published": ["LGPL"],
    "The server is distributed under the GNU Affero General Public License v3": ["AGPL"],
    "Photos are licensed under CC BY-NC-SA 4.0": ["CC-BY-NC-SA"],
    "Text licensed under CC BY-NC 2.0, photos licensed under CC BY-NC-SA 4.0": ["CC-BY-NC", "CC-BY-NC-SA"],
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA"],
    "This work is licensed under a Creative Commons Attribution 4.0 International License": ["CC-BY"],
    "Subject to the terms of the Mozilla Public License, v. 2.0": ["MPL"],
    "Dual-licensed under the Apache License, Version 2.0 and under the MIT license": ["Apache", "MIT"],
    "Use of this source code is governed by a license. Redistribution and use in source and binary forms, with or "
    "without modification, are permitted provided that the following conditions are met:": ["BSD"],
    "We took the license plates off and went to MIT under the bridge": [],
    "The general public was under the impression that parking is free": [],
}


@pytest.fixture(scope="module")
def found(spark):
    filler = "some other words that say nothing about it " * 30
    rows = [(text, filler + text + " " + filler) for text in STATED] + [(text + "!", text) for text in STATED]
    table = licenses.find_licenses(spark.createDataFrame(rows, "id string, text string"))
    return {r["id"]: r["licenses"] for r in table.collect()}


@pytest.mark.parametrize("text", STATED)
def test_stated_licences_are_found(found, text):
    assert [m["name"] for m in found[text]] == STATED[text]
    assert [m["name"] for m in found[text + "!"]] == STATED[text]
