"""Signature rules for licences, first rules first.

Patterns match texts reduced to lower-case words with single spaces, so "Version 2.0" reads
``version 2 0``.  A rule is tried only on texts that hold all its keywords.
"""

from __future__ import annotations

import re
from typing import NamedTuple


#: Label of licences that no rule names.
OTHER = "other"


class Rule(NamedTuple):
    label: str
    confidence: float
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]


#: Sentences from licence texts: label, keywords, pattern.
TEXTS = """
mit | permission granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | warranty noninfringement | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
mit-0 | permission granted | permission is hereby granted free of charge to any person obtaining a copy of this software (?:\\w+ ){10,40}without restriction (?:\\w+ ){15,40}the software is provided
isc | permission purpose | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | permission purpose | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software
bsd-4 | advertising acknowledgement | all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd-3 | redistributions endorse | redistributions (?:\\w+ ){30,120}(?:neither the names? of|may not be used to endorse) (?:\\w+ ){1,25}(?:endorse or promote products|specific prior written permission)
bsd-3 | neither endorse | neither the names? of (?:\\w+ ){1,20}may be used to endorse or promote products derived from this software
bsd-2 | redistributions binary | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
apache-2 | licensed compliance | you may not use this file except in compliance with the license
apache-2 | apache terms | apache license version 2 0 january 2004
gpl | gnu redistribute | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
lgpl | gnu redistribute | this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
agpl | gnu affero | under the terms of the gnu affero general public license as published by the free software foundation
mpl-2 | mozilla source | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla contents | the contents of this file are subject to the mozilla public license version 1 1
zlib | altered misrepresented | the origin of this software must not be misrepresented
zlib | altered source | altered source versions must be plainly marked as such
boost-1 | boost obtaining | boost software license version 1 0
unlicense | unencumbered domain | this is free and unencumbered software released into the public domain
wtfpl | want public | do what the fuck you want to public license
cc0 | waived copyright | to the extent possible under law (?:\\w+ ){1,20}has waived all copyright
ofl-1.1 | font reserved | this font software is licensed under the sil open font license version 1 1
json | software evil | the software shall be used for good not evil
beerware | beer buy | you can buy me a beer in return
postgresql | permission postgresql | permission to use copy modify and distribute this software and its documentation for any purpose without fee
openssl | openssl toolkit | this product includes software developed by the openssl project for use in the openssl toolkit
python-2 | python psf | python software foundation license version 2
proprietary | rights reserved confidential | (?:proprietary and )?confidential (?:\\w+ ){0,30}all rights reserved|all rights reserved (?:\\w+ ){0,30}confidential
proprietary | unauthorized copying | unauthorized copying of (?:this file|these files|this software) via any medium is strictly prohibited
proprietary | permission reproduced | no part of this (?:publication|book|document|work) may be reproduced
"""
#: Names that stand alone: label, keywords, pattern.
NAMES = """
mit | mit | (?:the )?mit licen[sc]e
mit | mit licensed | licensed under mit
mit | expat | expat licen[sc]e
mit | mit x11 | mit x11 licen[sc]e
x11 | x11 | x11 licen[sc]e
isc | isc | isc licen[sc]e
bsd-4 | bsd | (?:original bsd|bsd 4 clause|4 clause bsd|four clause bsd)(?: licen[sc]e)?
bsd-3 | bsd | (?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: licen[sc]e)?
bsd-2 | bsd clause | (?:bsd 2 clause|2 clause bsd|two clause bsd)(?: licen[sc]e)?
bsd-2 | bsd simplified | simplified bsd licen[sc]e
bsd-2 | freebsd | freebsd licen[sc]e
0bsd | 0bsd | 0bsd(?: licen[sc]e)?
0bsd | bsd zero | (?:zero clause bsd|bsd zero clause)(?: licen[sc]e)?
bsd | bsd | bsd(?: style| type)? licen[sc]e
apache | apache | apache (?:software )?licen[sc]e
apache-1.1 | apache | apache software licen[sc]e (?:version |v )?1 1
apache-1 | apache | apache (?:software )?licen[sc]e (?:version |v )?1 0
zlib | zlib | zlib(?: libpng)? licen[sc]e
zlib | libpng | libpng licen[sc]e
boost-1 | boost | boost (?:software )?licen[sc]e
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
artistic-1 | artistic | (?:perl )?artistic licen[sc]e(?: (?:version |v )?1 0)?
artistic-2 | artistic | artistic licen[sc]e (?:version |v )?2 0
ofl-1.1 | font | (?:sil )?open font licen[sc]e
python-2 | psf | psf licen[sc]e
python-2 | python foundation | python software foundation licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
openssl | openssl | openssl licen[sc]e
php-3 | php | php licen[sc]e(?: (?:version |v )?3 0?1?)?
ruby | ruby | ruby licen[sc]e
vim | vim | vim licen[sc]e
curl | curl | curl licen[sc]e
icu | icu | icu licen[sc]e
unicode | unicode | unicode (?:data files and software )?licen[sc]e
w3c | w3c | w3c (?:software (?:notice and )?)?licen[sc]e
ncsa | ncsa | (?:university of illinois )?ncsa (?:open source )?licen[sc]e
json | json | json licen[sc]e
beerware | beerware | beerware licen[sc]e
beerware | beer | beer ware licen[sc]e
ms-pl | microsoft | microsoft public licen[sc]e
ms-rl | microsoft | microsoft reciprocal licen[sc]e
cpl-1 | common public | common public licen[sc]e
ipl-1 | ibm | ibm public licen[sc]e
cecill | cecill | cecill(?: [abc])? licen[sc]e
osl-3 | software | open software licen[sc]e
afl-3 | academic | academic free licen[sc]e
ecl-2 | educational | educational community licen[sc]e
qpl-1 | public | q public licen[sc]e
sleepycat | sleepycat | sleepycat licen[sc]e
sspl-1 | server | server side public licen[sc]e
busl-1.1 | business | business source licen[sc]e
elastic-2 | elastic | elastic licen[sc]e(?: (?:version |v )?2(?: 0)?)?
commons-clause | commons | commons clause(?: license)?
polyform | polyform | polyform (?:noncommercial|small business|strict|shield) licen[sc]e
odbl-1 | database | open (?:data commons open )?database licen[sc]e
odc-by-1 | commons | open data commons attribution licen[sc]e
pddl-1 | domain | (?:open data commons )?public domain dedication and licen[sc]e
gfdl | gnu | gnu free documentation licen[sc]e
ogl-3 | government | open government licen[sc]e
llama | llama | llama (?:\\d )*community licen[sc]e
openrail | openrail | (?:creativeml |bigscience )?openrail(?: m)?(?: licen[sc]e)?
openrail | rail | (?:open |responsible ai )rail(?: m)? licen[sc]e
public-domain | public domain | (?:released|dedicated|placed|is|are) (?:in|to|into) the public domain
public-domain | public domain | public domain (?:work|dedication|mark)
proprietary | proprietary | proprietary licen[sc]e
proprietary | user agreement | end user licen[sc]e agreement
"""
#: Families whose members differ by version: label, full name, short name, versions.
VERSIONED = """
gpl | gnu general public licen[sc]e | gpl | 1 2 3
lgpl | gnu (?:lesser|library) general public licen[sc]e | lgpl | 2 2.1 3
agpl | gnu affero general public licen[sc]e | agpl | 1 3
mpl | mozilla public licen[sc]e | mpl | 1 1.1 2
epl | eclipse public licen[sc]e | epl | 1 2
eupl | european union public licen[sc]e | eupl | 1.1 1.2
cddl | common development and distribution licen[sc]e | cddl | 1 1.1
apache | apache (?:software )?licen[sc]e | apache | 2
lppl | latex project public licen[sc]e | lppl | 1.2 1.3
gfdl | gnu free documentation licen[sc]e | gfdl | 1.1 1.2 1.3
"""
#: Parts of the Creative Commons licences: code and name.
COMMONS_PARTS = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?", "sa": "share ?alike"}
COMMONS = ["by-nc-nd", "by-nc-sa", "by-nc", "by-nd", "by-sa", "by"]
COMMONS_VERSIONS = ["4.0", "3.0", "2.5", "2.0", "1.0", ""]


def _rule(label: str, confidence: float, keywords: str, pattern: str) -> Rule:
    return Rule(label, confidence, frozenset(keywords.encode().split()),
                re.compile(rf"(?<![^ ])(?:{pattern})(?![^ ])".encode()))


def _lines(table: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in table.strip().splitlines()]


def _version(number: str) -> str:
    """``2.1`` as ``2 1``; a whole number may be followed by a zero."""
    return number.replace(".", " ") if "." in number else f"{number}(?: 0)?"


def rules() -> list[Rule]:
    """All rules in the order of their priority: licence texts, names with a version, names, identifiers."""
    found = [_rule(label, 1.0, keywords, pattern) for label, keywords, pattern in _lines(TEXTS)]
    for label, name, short, versions in _lines(VERSIONED):
        for number in sorted(versions.split(), reverse=True):
            end = rf"(?: as published by the free software foundation)?(?: either)?(?: version)? (?:v ?)?{_version(number)}"
            word = next(w for w in name.split() if w.isalpha() and len(w) > 2)
            found.append(_rule(f"{label}-{number}", 0.95, word, rf"{name}{end}(?: or (?:any )?later(?: version)?)?"))
            found.append(_rule(f"{label}-{number}", 0.9, short, rf"{short}(?: licen[sc]e)?(?: version)? (?:v ?)?{_version(number)}"))
            found.append(_rule(f"{label}-{number}", 0.9, f"{short}v{number.split('.')[0]}", rf"{short}v{number.replace('.', ' ')}"))
        if short not in name:
            found.append(_rule(label, 0.8, short, rf"(?:(?<=gnu )|(?<=under )|(?<=the )){short}(?: licen[sc]e)?"))
        found.append(_rule(label, 0.8, word, name))
    for kind in COMMONS:
        parts = kind.split("-")
        name = " ".join(COMMONS_PARTS[p] for p in parts)
        for number in COMMONS_VERSIONS:
            end = rf" {number.replace('.', ' ')}" if number else ""
            found.append(_rule(f"cc-{kind}", 0.95 if number else 0.85, "cc by", rf"cc {' '.join(parts)}{end}"))
            found.append(_rule(f"cc-{kind}", 0.95 if number else 0.85, "creative commons attribution",
                               rf"creative commons {name}(?: (?:international|unported|generic|licen[sc]e|version))*{end}"))
        found.append(_rule(f"cc-{kind}", 0.9, "creativecommons licenses", rf"creativecommons org licenses {' '.join(parts)}"))
    found += [_rule("cc0", 0.9, "cc0", r"cc0(?: 1 0)?(?: universal)?"),
              _rule("cc0", 0.9, "creativecommons zero", "creativecommons org publicdomain zero")]
    found += [_rule(label, 0.8, keywords, pattern) for label, keywords, pattern in _lines(NAMES)]
    found.append(_rule(OTHER, 0.5, "licensed under", r"licensed under (?:the )?(?:\w+ ){1,5}licen[sc]e"))
    return found
