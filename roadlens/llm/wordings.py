"""Wordings that put a text under a licence, as templates for :mod:`roadlens.llm.licenses`.

Short licences are given whole, from the grant to the end of the disclaimer, so a changed or
missing clause is not accepted. Long licences are given by the notices that apply them.
``<<optional>>`` ... ``<<end>>`` may be missing; ``<<any N>>`` stands for up to N other words,
such as the name of a copyright holder.
"""

from __future__ import annotations

from itertools import product

_GRANT = """permission is hereby granted free of charge to any person obtaining a copy of this software and
associated documentation files the software to deal in the software without restriction including without limitation
the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
persons to whom the software is furnished to do so"""
_AS_IS = """the software is provided as is without warranty of any kind express or implied including but not limited to
the warranties of merchantability fitness for a particular purpose and noninfringement in no event shall the
<<any 8>> be liable for any claim damages or other liability whether in an action of contract tort or otherwise
arising from out of or in connection with the software or the use or other dealings in the software"""
_MIT_CONDITION = """subject to the following conditions the above copyright notice and this permission notice
<<optional>>including the next paragraph<<end>> shall be included in all copies or substantial portions of the software"""

_ISC_GRANT = """permission to use copy modify and <<optional>>or<<end>> distribute this software for any purpose with or
without fee is hereby granted"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies"
_ISC_AS_IS = """the software is provided as is and <<any 8>> disclaims all warranties with regard to this software
including all implied warranties of merchantability and fitness in no event shall <<any 8>> be liable for any special
direct indirect or consequential damages or any damages whatsoever resulting from loss of use data or profits whether
in an action of contract negligence or other tortious action arising out of or in connection with the use or
performance of this software"""

_BSD_GRANT = """redistribution and use in source and binary forms with or without modification are permitted provided that
the following conditions are met <<optional>>1<<end>> redistributions of source code must retain the above copyright
notice this list of conditions and the following disclaimer <<optional>>2<<end>> redistributions in binary form must
reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or
other materials provided with the distribution"""
_BSD_NAMES = """<<optional>>3<<end>> neither the name of <<any 12>> nor the names of <<any 3>> contributors may be used to
endorse or promote products derived from this software without specific prior written permission"""
_BSD_AS_IS = """this software is provided by <<any 12>> as is and any express or implied warranties including but not
limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event
shall <<any 12>> be liable for any direct indirect incidental special exemplary or consequential damages including but
not limited to procurement of substitute goods or services loss of use data or profits or business interruption however
caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise
arising in any way out of the use of this software even if advised of the possibility of such damage"""

#: Name of each GNU licence and its versions, by label.
GNU = {
    "gpl-2": ("gnu general public license", "2"),
    "gpl-3": ("gnu general public license", "3"),
    "lgpl-2.1": ("gnu lesser general public license", "2 1"),
    "lgpl-3": ("gnu lesser general public license", "3"),
    "agpl-3": ("gnu affero general public license", "3"),
}

#: Terms in the full name of each Creative Commons licence, by label.
CREATIVE_COMMONS = {
    "cc-by": (),
    "cc-by-sa": ("share alike",),
    "cc-by-nd": ("no derivatives",),
    "cc-by-nc": ("non commercial",),
    "cc-by-nc-sa": ("non commercial", "share alike"),
    "cc-by-nc-nd": ("non commercial", "no derivatives"),
}


def _gnu(name: str, version: str) -> list[str]:
    return [
        f"licensed under the {name} <<optional>>version<<end>> {version}",
        "free software <<optional>>you can<<end>> redistribute it and or modify it under the terms of <<optional>>version "
        f"{version} of<<end>> the {name} as published by the free software foundation <<optional>>either<<end>> version "
        f"{version} of the license",
    ]


def _creative_commons(terms: tuple[str, ...]) -> list[str]:
    """Each term is written as one word or as two."""
    spelt = product(*[(term, term.replace(" ", "")) for term in terms])
    version = " ".join(f"<<optional>>{v}<<end>>" for v in ("4 0", "3 0", "2 5", "2 0", "international", "unported", "public"))
    return [" ".join(["creative commons attribution", *words, version, "license"]) for words in spelt]


TEMPLATES = {
    "mit": [f"{_GRANT} {_MIT_CONDITION} {_AS_IS}"],
    "mit-0": [f"{_GRANT} {_AS_IS}"],
    "isc": [f"{_ISC_GRANT} {_ISC_CONDITION} {_ISC_AS_IS}"],
    "0bsd": [f"{_ISC_GRANT} {_ISC_AS_IS}"],
    "bsd-2": [f"{_BSD_GRANT} {_BSD_AS_IS}"],
    "bsd-3": [f"{_BSD_GRANT} {_BSD_NAMES} {_BSD_AS_IS}"],
    "apache-2": ["licensed under the apache license <<optional>>version<<end>> 2"],
    "mpl-2": [
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not "
        "distributed with this file you can obtain one at <<any 1>> mozilla org mpl 2 0"
    ],
    **{label: _gnu(*terms) for label, terms in GNU.items()},
    **{label: _creative_commons(terms) for label, terms in CREATIVE_COMMONS.items()},
}
