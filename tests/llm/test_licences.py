"""Licences by notice and by folder, over a small made-up file tree."""

from __future__ import annotations

from orderlens.llm.licences import scan_licences

APACHE, MIT = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."


def test_notices_and_folders(spark):
    files = [
        ("a/LICENSE", f"{MIT}\n"), ("a/b/x.txt", "the version of the work"), ("a/b/c/LICENCE.md", APACHE), ("a/b/c/d/y", None), ("a/b/c/z.txt", "z " * 9000 + f"\n# {MIT.upper()}"),
        ("ab/x.txt", "a license is a thing, says the text of this long line about a license under which we work"), ("top", ""), (None, "nothing"), (None, APACHE), ("a/b/x.txt", "again"),
        *[(f"n/{i}", "the words of this text are under the version") for i in range(60)],
    ]
    got = [(r.path, r.licence, r.inherited, r.licence_folder) for r in scan_licences(spark.createDataFrame([(*f, "s") for f in files], "path string, text string, score string")).collect()]
    want = [
        ("a/LICENSE", "MIT", False, None), ("a/b/x.txt", "MIT", True, "a"), ("a/b/c/LICENCE.md", "Apache-2.0", False, None), ("a/b/c/d/y", "Apache-2.0", True, "a/b/c"),
        ("a/b/c/z.txt", "MIT", False, None), ("ab/x.txt", None, False, None), ("top", None, False, None), (None, None, False, None), (None, "Apache-2.0", False, None), ("a/b/x.txt", "MIT", True, "a"),
        *[(f"n/{i}", None, False, None) for i in range(60)],
    ]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_licence_at_the_root_and_empty_table(spark):
    files = spark.createDataFrame([("COPYING", MIT), ("a/b", "x"), ("c", "y")], "path string, text string")
    assert {(r.path, r.licence, r.licence_folder) for r in scan_licences(files).collect()} == {("COPYING", "MIT", None), ("a/b", "MIT", ""), ("c", "MIT", "")}
    assert scan_licences(files.limit(0)).count() == 0


def test_notices_with_other_words(spark):
    """Common words around a notice weigh little, and a copyright holder's name is in a sentence of its own."""
    found = {"a": "This project is released under the MIT License.", "b": "Copyright 2021 Jane Doe. Released under the MIT License.", "c": "This article is licensed under CC BY 4.0.", "d": "This is a project and an article released under the MIT License"}
    files = [*found.items(), *[(f"n/{i}", "this is a project and an article") for i in range(2_000)]]
    got = {r.path: r.licence for r in scan_licences(spark.createDataFrame(files, "path string, text string")).where("licence is not null").collect()}
    assert got == {"a": "MIT", "b": "MIT", "c": "CC-BY-4.0", "d": "MIT"}


MIT_TEXT = """MIT License

Copyright (c) 2021 Jane Doe

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD_TEXT = """Copyright 2020 The Authors. All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are
met:

   * Redistributions of source code must retain the above copyright notice.
"""
GPL_HEADER = """# Some tool.
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
import os
"""
APACHE_HEADER = """/*
 * Licensed under the Apache License, Version 2.0 (the "License");
 * you may not use this file except in compliance with the License.
 * You may obtain a copy of the License at
 *
 *     http://www.apache.org/licenses/LICENSE-2.0
 */
"""


def test_full_texts_and_headers(spark):
    files = [
        ("mit/LICENSE", MIT_TEXT), ("mit/src/a.c", "int main;"), ("bsd/LICENSE.txt", BSD_TEXT), ("bsd/b.c", None), ("x/gpl.py", GPL_HEADER), ("x/apache.c", APACHE_HEADER),
        ("gpl/COPYING", "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007"), ("gpl/c.c", "x"),
        ("x/prose", "We use this software and the source of a copy is free; any person may use it without charge under conditions."),
        *[(f"n/{i}", "this is a project of the authors and any use of it is free in source form, or not at all") for i in range(500)],
    ]
    got = {r.path: r.licence for r in scan_licences(spark.createDataFrame(files, "path string, text string")).where("licence is not null").collect()}
    assert got == {
        "mit/LICENSE": "MIT", "mit/src/a.c": "MIT", "bsd/LICENSE.txt": "BSD-3-Clause", "bsd/b.c": "BSD-3-Clause", "x/gpl.py": "GPL-3.0",
        "x/apache.c": "Apache-2.0", "gpl/COPYING": "GPL-3.0", "gpl/c.c": "GPL-3.0",
    }
