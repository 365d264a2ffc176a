"""Whole licence texts get their label; near misses and cut texts don't."""

from __future__ import annotations

import pytest

from roadlens.llm import licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
CONDITION = MIT[MIT.index(", subject to") : MIT.index("THE SOFTWARE IS")]

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_3 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""
NAMES = BSD_3[BSD_3.index("3. Neither") : BSD_3.index("THIS SOFTWARE IS")]

GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by
the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

TEXTS = {
    "mit": MIT,
    "mit-0": MIT.replace(CONDITION, ".\n\n"),
    "isc": ISC,
    "0bsd": ISC.replace(", provided that the above copyright notice and this permission notice appear in all copies", ""),
    "bsd-3": BSD_3,
    "bsd-2": BSD_3.replace(NAMES, ""),
    "gpl-2": GNU.format("General Public License", "2"),
    "gpl-3": GNU.format("General Public License", "3"),
    "lgpl-2.1": GNU.format("Lesser General Public License", "2.1"),
    "lgpl-3": GNU.format("Lesser General Public License", "3"),
    "agpl-3": GNU.format("Affero General Public License", "3"),
    "mpl-2": MPL,
    "cc-by": "This work is under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "Creative Commons Attribution-ShareAlike 3.0 Unported License",
    "cc-by-nc": "Creative Commons Attribution-Non Commercial 4.0 International Public License",
    "cc-by-nc-sa": "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "cc-by-nc-nd": "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
}

# Made up for the test: licences with a clause added, changed or left out.
NEAR_MISSES = [
    MIT.replace("THE SOFTWARE IS", "The Software shall be used for Good, not Evil.\n\nTHE SOFTWARE IS"),
    MIT.replace("free of charge", "for a fee"),
    BSD_3.replace("are permitted", "are not permitted"),
    BSD_3[: BSD_3.index("1. ")] + "you pay me.",
    ISC.replace("with or without fee", "without fee"),
    GNU.format("General Private License", "3"),
    MPL.replace("Mozilla", "Godzilla"),
    "Creative Commons Attribution-NonFree 4.0 License",
]


@pytest.fixture(scope="module")
def scan(spark):
    def labels(texts: list[str]) -> list[str]:
        found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "i int, text string"))
        return [r["labels"] for r in found.orderBy("i").collect()]

    return labels


def test_whole_texts_get_exactly_their_label(scan):
    framed = [f"Copyright 2026 Someone\n\n{text}\n\nThe program starts here." for text in TEXTS.values()]
    assert scan(framed) == list(TEXTS)


def test_near_misses_and_cut_texts_get_none(scan):
    cut = [" ".join(TEXTS[k].split()[:-6]) for k in ("mit", "mit-0", "isc", "0bsd", "bsd-2", "bsd-3", "mpl-2")]
    assert scan(NEAR_MISSES + cut) == [""] * (len(NEAR_MISSES) + len(cut))
