"""Ordered signature rules for licence texts.

A rule is a regular expression over a text's lower-case words, joined by single
spaces. Earlier rules have priority. Sentences of the licence texts and of the
usual file headers come first. After them, each licence family gives rules for
its SPDX tag, its grant phrase, its versioned names and its plain names.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count
from typing import NamedTuple


class Rule(NamedTuple):
    priority: int
    label: str
    pattern: str
    score: float


class Notice(NamedTuple):
    label: str
    keyword: str  # the start of one of its words, without which it can't match
    pattern: str


class Family(NamedTuple):
    label: str
    keyword: str  # as in notices, for all rules of the family
    names: str  # a regular expression
    versions: tuple[str, ...] = ()


#: Licences whose names are phrases to report wherever they stand.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Sentences of licence texts and file headers.
NOTICES = (
    Notice("mit", "permission", "permission is hereby granted free of charge to any person obtaining a copy"),
    Notice("mit", "permission", "the above copyright notice and this permission notice shall be included in all copies or substantial portions"),
    Notice("mit", "opensource", "opensource org licenses mit"),
    Notice("boost-1.0", "permission", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    Notice("boost-1.0", "boost", "boost org license 1 0"),
    Notice("isc", "permission", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    Notice("0bsd", "permission", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    Notice("postgresql", "permission", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    Notice("hpnd", "permission", "permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose(?: and without fee)? is hereby granted"),
    Notice("bsd", "redistribution", "redistribution and use in source and binary forms(?: with or without modification are permitted)?"),
    Notice("bsd", "redistribution", "redistributions of source code must retain the above copyright notice"),
    Notice("bsd", "redistribution", "redistributions in binary form must reproduce the above copyright notice"),
    Notice("bsd-3-clause", "neither", "neither the names? of (?:[^ ]+ ){1,20}may be used to endorse or promote products"),
    Notice("bsd-4-clause", "advertising", "all advertising materials mentioning features or use of this software must display"),
    Notice("bsd", "copyright holder", "this software is provided by the copyright holders? and contributors as is"),
    Notice("apache-2.0", "apache", "apache (?:version |v ?)?2(?: 0)?"),
    Notice("apache-2.0", "apache", "apache org licenses license 2 0"),
    Notice("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    Notice("apache-2.0", "unless required", "unless required by applicable law or agreed to in writing software distributed under the license"),
    Notice("apache-1.1", "apache", "this product includes software developed by the apache software foundation"),
    Notice("gpl", "free software", "this program is free software you can redistribute it(?: and or modify it)?"),
    Notice("gpl", "in the hope", "this program is distributed in the hope that it will be useful"),
    Notice("gpl-2.0", "take away", "the licenses for most software are designed to take away your freedom"),
    Notice("gpl-3.0", "copyleft", "the gnu general public license is a free copyleft license"),
    Notice("gpl-2.0", "public licen", "gnu general public license version 2 june 1991"),
    Notice("gpl-3.0", "public licen", "gnu general public license version 3 29 june 2007"),
    Notice("gpl-2.0", "gnu org", "gnu org licenses (?:old licenses )?gpl 2 0"),
    Notice("gpl-3.0", "gnu org", "gnu org licenses gpl 3 0"),
    Notice("lgpl", "free software", "this library is free software you can redistribute it(?: and or modify it)?"),
    Notice("lgpl", "in the hope", "this library is distributed in the hope that it will be useful"),
    Notice("lgpl-2.1", "public licen", "gnu lesser general public license version 2 1 february 1999"),
    Notice("agpl-3.0", "copyleft", "the gnu affero general public license is a free copyleft license"),
    Notice("agpl-3.0", "gnu org", "gnu org licenses agpl 3 0"),
    Notice("gfdl", "permission", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    Notice("gfdl", "invariant", "with no invariant sections no front cover texts and no back cover texts"),
    Notice("mpl-2.0", "source code form", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Notice("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    Notice("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    Notice("mpl-1.1", "mozilla", "the contents of this file are subject to the mozilla public license version 1 1"),
    Notice("epl", "eclipse", "this program and the accompanying materials are made available under the terms of the eclipse public license"),
    Notice("epl", "eclipse", "eclipse org legal epl"),
    Notice("cddl", "common development", "subject to the terms of the common development and distribution license"),
    Notice("zlib", "held liable", "in no event will the authors be held liable for any damages arising from the use of this software"),
    Notice("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    Notice("zlib", "altered source", "altered source versions must be plainly marked as such"),
    Notice("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    Notice("unlicense", "anyone is free", "anyone is free to copy modify publish use compile sell or distribute this software"),
    Notice("wtfpl", "do what", "do what the fuck you want to(?: public license)?"),
    Notice("beerware", "retain this notice", "as long as you retain this notice you can do whatever you want with this stuff"),
    Notice("json", "good not evil", "the software shall be used for good not evil"),
    Notice("blessing", "share freely", "may you share freely never taking more than you give"),
    Notice("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    Notice("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    Notice("public-domain", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    Notice("ofl-1.1", "font software", "this font software is licensed under the sil open font license version 1 1"),
    Notice("ofl", "font software", "the font software may be modified altered or added to"),
    Notice("artistic-1.0", "artistic", "maintains some semblance of artistic control"),
    Notice("artistic-2.0", "free software", "the terms under which a given free software package may be copied modified distributed and or redistributed"),
    Notice("perl", "perl itself", "under the same terms as perl itself"),
    Notice("openssl", "openssl", "this product includes software developed by the openssl project"),
    Notice("php", "php", "this product includes php software"),
    Notice("ijg", "independent jpeg", "based in part on the work of the independent jpeg group"),
    Notice("commons-clause", "right to sell", "does not grant to you the right to sell the software"),
    Notice("ogl", "public sector", "contains public sector information licensed under the open government licence"),
    Notice("public-domain", "public domain", "(?:dedicated|released|placed) (?:to|in|into) the public domain"),
    Notice("all-rights-reserved", "rights reserved", "all rights reserved"),
)

#: Licences by name.
FAMILIES = (
    Family("agpl", "affero", "(?:gnu )?affero general public licen[sc]e", ("1.0", "3.0")),
    Family("agpl", "agpl", "(?:gnu )?agpl", ("1.0", "3.0")),
    Family("lgpl", "public licen", "(?:gnu )?(?:lesser|library) general public licen[sc]e", ("2.0", "2.1", "3.0")),
    Family("lgpl", "lgpl", "(?:gnu )?lgpl", ("2.0", "2.1", "3.0")),
    Family("gpl", "public licen", "(?:gnu )?general public licen[sc]e", ("1.0", "2.0", "3.0")),
    Family("gpl", "gpl", "(?:gnu )?gpl", ("1.0", "2.0", "3.0")),
    Family("gfdl", "documentation licen", "(?:gnu )?free documentation licen[sc]e", ("1.1", "1.2", "1.3")),
    Family("apache", "apache", "apache(?: software)? licen[sc]e", ("1.0", "1.1", "2.0")),
    Family("cc-by-nc-nd", "nc nd", "cc by nc nd", ("2.0", "2.5", "3.0", "4.0")),
    Family("cc-by-nc-sa", "nc sa", "cc by nc sa", ("2.0", "2.5", "3.0", "4.0")),
    Family("cc-by-nc", "by nc", "cc by nc", ("2.0", "2.5", "3.0", "4.0")),
    Family("cc-by-nd", "by nd", "cc by nd", ("2.0", "2.5", "3.0", "4.0")),
    Family("cc-by-sa", "by sa", "cc by sa", ("2.0", "2.5", "3.0", "4.0")),
    Family("cc-by", "cc by", "cc by", ("2.0", "2.5", "3.0", "4.0")),
    Family("cc-by-nc-nd", "commons", "creative commons attribution non ?commercial no ?deriv(?:ative|s|atives)", ("3.0", "4.0")),
    Family("cc-by-nc-sa", "commons", "creative commons attribution non ?commercial share ?alike", ("3.0", "4.0")),
    Family("cc-by-nc", "commons", "creative commons attribution non ?commercial", ("3.0", "4.0")),
    Family("cc-by-sa", "commons", "creative commons attribution share ?alike", ("3.0", "4.0")),
    Family("cc-by", "commons", "creative commons attribution", ("3.0", "4.0")),
    Family("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd", ("2.0", "2.5", "3.0", "4.0")),
    Family("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa", ("2.0", "2.5", "3.0", "4.0")),
    Family("cc-by-nc", "creativecommons", "creativecommons org licenses by nc", ("2.0", "2.5", "3.0", "4.0")),
    Family("cc-by-nd", "creativecommons", "creativecommons org licenses by nd", ("2.0", "2.5", "3.0", "4.0")),
    Family("cc-by-sa", "creativecommons", "creativecommons org licenses by sa", ("2.0", "2.5", "3.0", "4.0")),
    Family("cc-by", "creativecommons", "creativecommons org licenses by", ("2.0", "2.5", "3.0", "4.0")),
    Family("cc0", "cc0", "cc0", ("1.0",)),
    Family("mpl", "mozilla", "mozilla public licen[sc]e", ("1.0", "1.1", "2.0")),
    Family("epl", "eclipse", "eclipse public licen[sc]e", ("1.0", "2.0")),
    Family("eupl", "european union", "european union public licen[sc]e", ("1.0", "1.1", "1.2")),
    Family("cddl", "common development", "common development and distribution licen[sc]e", ("1.0", "1.1")),
    Family("artistic", "artistic", "artistic licen[sc]e", ("1.0", "2.0")),
    Family("boost", "boost", "boost software licen[sc]e", ("1.0",)),
    Family("afl", "academic free", "academic free licen[sc]e", ("2.1", "3.0")),
    Family("osl", "open software", "open software licen[sc]e", ("2.1", "3.0")),
    Family("odbl", "open database", "open (?:data commons )?open database licen[sc]e|open database licen[sc]e", ("1.0",)),
    Family("ofl", "open font", "(?:sil )?open font licen[sc]e", ("1.0", "1.1")),
    Family("cpl", "common public", "common public licen[sc]e", ("1.0",)),
    Family("upl", "universal permissive", "universal permissive licen[sc]e", ("1.0",)),
    Family("ms-pl", "microsoft", "microsoft public licen[sc]e"),
    Family("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e"),
    Family("ncsa", "ncsa", "ncsa open source licen[sc]e"),
    Family("psf", "python software", "python software foundation licen[sc]e", ("2.0",)),
    Family("php", "php licen", "php licen[sc]e", ("3.0",)),
    Family("w3c", "w3c", "w3c software(?: and document)? (?:notice and )?licen[sc]e"),
    Family("ogl", "open government", "open government licen[sc]e", ("1.0", "2.0", "3.0")),
    Family("busl", "business source", "business source licen[sc]e", ("1.1",)),
    Family("sspl", "server side", "server side public licen[sc]e", ("1.0",)),
    Family("elastic", "elastic", "elastic licen[sc]e", ("2.0",)),
    Family("openrail", "openrail", "(?:creativeml )?openrail(?: m)?"),
    Family("zlib", "zlib", "zlib licen[sc]e"),
    Family("isc", "isc licen", "isc licen[sc]e"),
    Family("unlicense", "unlicense", "unlicense"),
    Family("wtfpl", "wtfpl", "wtfpl", ("2.0",)),
    Family("mit", "mit", "mit(?: x11)? licen[sc]e"),
    Family("bsd-2-clause", "bsd", "(?:2|two) clause bsd(?: licen[sc]e)?|simplified bsd(?: licen[sc]e)?"),
    Family("bsd-3-clause", "bsd", "(?:3|three) clause bsd(?: licen[sc]e)?|(?:new|revised|modified) bsd(?: licen[sc]e)?"),
    Family("bsd", "bsd", "bsd(?: style)? licen[sc]e"),
)


#: Between a licence's name and its number, as in "as published by the Free Software Foundation, either version 3".
_BEFORE_VERSION = "(?: as published by the free software foundation)?(?: either)?"


def _version(text: str) -> str:
    """Words of a version number, as in "v. 2.0"; a final zero may be left out."""
    whole, part = text.split(".")
    return "(?:version |v ?)?" + (f"{whole}(?: 0)?(?! [0-9] )" if part == "0" else f"{whole} {part}")


def signature_rules() -> dict[str, list[Rule]]:
    """The rules of each keyword, with priorities running over all of them."""
    number, found = count(), defaultdict(list)

    def add(keyword: str, label: str, pattern: str, score: float) -> None:
        found[keyword].append(Rule(next(number), label, f"(?<= )(?:{pattern})(?= )", score))

    for notice in NOTICES:
        add(notice.keyword, notice.label, notice.pattern, 1.0)
    for family in FAMILIES:
        name = f"(?:{family.names})"
        grant = f"licen[sc]ed under (?:the |an? )?(?:terms of the )?{name}"
        tag = f"spdx licen[sc]e identifier {name}"
        for version in family.versions:
            for form, score in ((grant, 1.0), (tag, 1.0), (name, 0.9)):
                add(family.keyword, f"{family.label}-{version}", f"{form}{_BEFORE_VERSION} {_version(version)}(?: or later)?", score)
        for form, score in ((grant, 0.9), (tag, 1.0), (name, 0.7)):
            add(family.keyword, family.label, form, score)
    return dict(found)
