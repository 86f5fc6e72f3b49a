"""Regex rules for licence detection.

Patterns are matched against normalised text: lower-cased words without punctuation, joined by single spaces,
so "GPL-2.0+" becomes ``gpl 2 0``. A pattern's first word must be a literal, the keyword that triggers it.
"""

import math
import re
from collections.abc import Iterator
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence detection rule. When two detections overlap, the higher ``priority`` takes precedence."""

    label: str
    pattern: str
    priority: int
    confidence: float

    @property
    def keyword(self) -> str:
        """The word that must be present for the pattern to be evaluated."""
        keyword = self.pattern.partition(" ")[0]
        if not re.fullmatch(r"[^\W_A-Z]+", keyword):
            raise ValueError(
                f"a pattern must start with a plain lower-case word: {self.pattern}"
            )
        return keyword

    @property
    def max_words(self) -> int:
        """The maximum number of words a match can span. Raises ``ValueError`` if it is unbounded."""
        max_spaces = _count_max_spaces(_REGEX_TOKEN_PATTERN.finditer(self.pattern))
        if max_spaces == math.inf:
            raise ValueError(
                f"a pattern must span a bounded number of words: {self.pattern}"
            )
        return max_spaces + 1


# Matches one regex token (a group opener, character class, escape or single character) and its quantifier.
_REGEX_TOKEN_PATTERN = re.compile(
    r"(?P<element>\((?:\?(?:<\w+>|<?[=!]|[\w-]*:|>))?|\[\^?\]?(?:\\.|[^]])*\]|\\[pP]\{\w+\}|\\x\w\w|\\?.)"
    r"(?:(?:(?P<endless>[*+]|\{\d+,\})|\?|\{(?:\d+,)?(?P<most>\d+)\})[?+]?)?"
)


def _count_max_spaces(tokens: Iterator[re.Match]) -> float:
    """Return the maximum number of spaces the rest of the current group can match, including its repeats."""
    branch_spaces = [0]
    for token in tokens:
        element = token["element"]
        max_repeats = math.inf if token["endless"] else int(token["most"] or 1)
        if element == ")":
            return max(branch_spaces) and max(branch_spaces) * max_repeats
        if element == "|":
            branch_spaces.append(0)
        elif element.startswith("("):
            branch_spaces[-1] += _count_max_spaces(tokens)
        elif _can_match_space(element):
            branch_spaces[-1] += max_repeats
    return max(branch_spaces)


def _can_match_space(element: str) -> bool:
    """Return whether a regex element could match a space.

    Python's ``re`` does not support Unicode properties. The letter, mark and number properties never match
    a space; any other property is assumed to.
    """
    simplified = re.sub(r"\\p\{[LMN]\w?\}", "a", element)
    return bool(re.search(r"\\[pP]", simplified) or re.fullmatch(simplified, " "))


# Phrases that are always reported, regardless of rule matches, mapped to their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_LICENSE_PATTERN = "licen[sc]e"

# Licence names as (label, pattern, versions). Each listed version gets its own label.
_LICENSE_NAMES = [
    ("agpl", f"gnu affero general public {_LICENSE_PATTERN}", "3.0"),
    ("agpl", f"affero general public {_LICENSE_PATTERN}", "1.0 3.0"),
    (
        "lgpl",
        f"gnu (?:lesser|library) general public {_LICENSE_PATTERN}",
        "2.1 2.0 3.0",
    ),
    ("lgpl", f"lesser (?:gnu )?general public {_LICENSE_PATTERN}", "2.1 3.0"),
    ("gpl", f"gnu (?:general )?public {_LICENSE_PATTERN}", "1.0 2.0 3.0"),
    ("gpl", f"general public {_LICENSE_PATTERN}", "2.0 3.0"),
    ("gpl", "licence publique générale gnu", ""),
    ("gpl", "licencia pública general (?:de )?gnu", ""),
    ("gfdl", f"gnu free documentation {_LICENSE_PATTERN}", "1.1 1.2 1.3"),
    ("apache", f"apache (?:software )?{_LICENSE_PATTERN}", "1.1 1.0 2.0"),
    ("mit", f"mit (?:x11 |expat )?{_LICENSE_PATTERN}d?", ""),
    ("mit", f"expat {_LICENSE_PATTERN}", ""),
    ("mit", "licencia mit", ""),
    ("mit-0", "mit no attribution", ""),
    ("bsd", f"bsd (?:style )?{_LICENSE_PATTERN}d?", ""),
    ("0bsd", "bsd zero clause", ""),
    ("bsd-2-clause", "bsd (?:2|two) clause", ""),
    ("bsd-2-clause", f"simplified bsd {_LICENSE_PATTERN}", ""),
    ("bsd-2-clause", f"freebsd {_LICENSE_PATTERN}", ""),
    ("bsd-3-clause", "bsd (?:3|three) clause", ""),
    ("bsd-3-clause", f"modified bsd {_LICENSE_PATTERN}", ""),
    ("bsd-3-clause", f"revised bsd {_LICENSE_PATTERN}", ""),
    ("bsd-4-clause", "bsd (?:4|four) clause", ""),
    ("isc", f"isc {_LICENSE_PATTERN}", ""),
    ("mpl", f"mozilla public {_LICENSE_PATTERN}", "1.1 1.0 2.0"),
    ("npl", f"netscape public {_LICENSE_PATTERN}", "1.1 1.0"),
    ("epl", f"eclipse public {_LICENSE_PATTERN}", "1.0 2.0"),
    ("edl", f"eclipse distribution {_LICENSE_PATTERN}", "1.0"),
    ("cpl", f"common public {_LICENSE_PATTERN}", "1.0"),
    ("cpal", f"common public attribution {_LICENSE_PATTERN}", "1.0"),
    ("cddl", f"common development and distribution {_LICENSE_PATTERN}", "1.1 1.0"),
    ("eupl", f"european union public {_LICENSE_PATTERN}", "1.1 1.2 1.0"),
    (
        "cecill",
        f"cecill (?:free software )?{_LICENSE_PATTERN}(?: agreement)?",
        "2.1 2.0",
    ),
    ("cecill-b", "cecill b", ""),
    ("cecill-c", "cecill c", ""),
    ("artistic", f"artistic {_LICENSE_PATTERN}", "1.0 2.0"),
    ("afl", f"academic free {_LICENSE_PATTERN}", "2.1 3.0"),
    ("osl", f"open software {_LICENSE_PATTERN}", "2.1 3.0"),
    ("ecl", f"educational community {_LICENSE_PATTERN}", "1.0 2.0"),
    ("bsl", f"boost software {_LICENSE_PATTERN}", "1.0"),
    ("busl", f"business source {_LICENSE_PATTERN}", "1.1"),
    ("sspl", f"server side public {_LICENSE_PATTERN}", "1.0"),
    ("elastic", f"elastic {_LICENSE_PATTERN}", "2.0"),
    ("polyform-noncommercial", f"polyform noncommercial {_LICENSE_PATTERN}", ""),
    ("polyform-small-business", f"polyform small business {_LICENSE_PATTERN}", ""),
    ("ms-pl", f"microsoft public {_LICENSE_PATTERN}", ""),
    ("ms-rl", f"microsoft reciprocal {_LICENSE_PATTERN}", ""),
    ("apsl", f"apple public source {_LICENSE_PATTERN}", "2.0"),
    ("ipl", f"ibm public {_LICENSE_PATTERN}", "1.0"),
    ("spl", f"sun public {_LICENSE_PATTERN}", "1.0"),
    ("lpl", f"lucent public {_LICENSE_PATTERN}", ""),
    ("rpl", f"reciprocal public {_LICENSE_PATTERN}", "1.5"),
    ("upl", f"universal permissive {_LICENSE_PATTERN}", "1.0"),
    ("lppl", f"latex project public {_LICENSE_PATTERN}", "1.2 1.3c"),
    ("psf", f"python software foundation {_LICENSE_PATTERN}", "2.0"),
    ("php", f"php {_LICENSE_PATTERN}", "3.01 3.0"),
    ("zpl", f"zope public {_LICENSE_PATTERN}", "2.1 2.0"),
    ("ofl", f"sil open font {_LICENSE_PATTERN}", "1.1 1.0"),
    ("oldap", f"openldap public {_LICENSE_PATTERN}", "2.8"),
    ("mulanpsl", f"mulan permissive software {_LICENSE_PATTERN}", "1.0 2.0"),
    ("blueoak", f"blue oak model {_LICENSE_PATTERN}", ""),
    ("ncsa", f"ncsa open source {_LICENSE_PATTERN}", ""),
    ("nasa", "nasa open source agreement", "1.3"),
    ("zlib", f"zlib (?:libpng )?{_LICENSE_PATTERN}", ""),
    ("openssl", f"openssl {_LICENSE_PATTERN}", ""),
    ("postgresql", f"postgresql {_LICENSE_PATTERN}", ""),
    ("ruby", f"ruby {_LICENSE_PATTERN}", ""),
    ("vim", f"vim {_LICENSE_PATTERN}", ""),
    ("x11", f"x11 {_LICENSE_PATTERN}", ""),
    ("sleepycat", f"sleepycat {_LICENSE_PATTERN}", ""),
    ("ftl", f"freetype (?:project )?{_LICENSE_PATTERN}", ""),
    ("unicode", f"unicode (?:inc )?{_LICENSE_PATTERN}", ""),
    ("w3c", f"w3c software (?:and document )?(?:notice and )?{_LICENSE_PATTERN}", ""),
    ("hippocratic", f"hippocratic {_LICENSE_PATTERN}", "2.1"),
    ("apl", f"adaptive public {_LICENSE_PATTERN}", "1.0"),
    ("aladdin", f"aladdin free public {_LICENSE_PATTERN}", ""),
    ("aal", f"attribution assurance {_LICENSE_PATTERN}", ""),
    ("cal", f"cryptographic autonomy {_LICENSE_PATTERN}", "1.0"),
    ("cern-ohl", f"cern open hardware {_LICENSE_PATTERN}", "1.2 2.0"),
    ("tapr-ohl", f"tapr open hardware {_LICENSE_PATTERN}", "1.0"),
    ("shl", f"solderpad hardware {_LICENSE_PATTERN}", ""),
    ("efl", f"eiffel forum {_LICENSE_PATTERN}", "1.0 2.0"),
    ("erlpl", f"erlang public {_LICENSE_PATTERN}", "1.1"),
    ("ipa", f"ipa font {_LICENSE_PATTERN}", ""),
    ("ufl", f"ubuntu font {_LICENSE_PATTERN}", "1.0"),
    ("imagemagick", f"imagemagick {_LICENSE_PATTERN}", ""),
    ("miros", f"miros {_LICENSE_PATTERN}", ""),
    ("ngpl", f"nethack general public {_LICENSE_PATTERN}", ""),
    ("nokia", f"nokia open source {_LICENSE_PATTERN}", ""),
    ("nposl", f"non profit open software {_LICENSE_PATTERN}", "3.0"),
    ("qpl", f"q public {_LICENSE_PATTERN}", "1.0"),
    ("rpsl", f"realnetworks public source {_LICENSE_PATTERN}", "1.0"),
    ("sgi-b", f"sgi free software {_LICENSE_PATTERN} b", "2.0"),
    ("sissl", f"sun industry standards source {_LICENSE_PATTERN}", ""),
    ("watcom", f"sybase open watcom public {_LICENSE_PATTERN}", "1.0"),
    ("zimbra", f"zimbra public {_LICENSE_PATTERN}", "1.3 1.4"),
    ("confluent", f"confluent community {_LICENSE_PATTERN}", ""),
    ("fsl", f"functional source {_LICENSE_PATTERN}", "1.1"),
    ("parity", f"parity public {_LICENSE_PATTERN}", ""),
    ("prosperity", f"prosperity public {_LICENSE_PATTERN}", ""),
    ("polyform-shield", f"polyform shield {_LICENSE_PATTERN}", ""),
    ("nlod", f"norwegian {_LICENSE_PATTERN} for open government data", "1.0 2.0"),
    ("c-uda", "computational use of data agreement", "1.0"),
    ("o-uda", "open use of data agreement", "1.0"),
    ("odbl", f"open database {_LICENSE_PATTERN}", "1.0"),
    ("odc-by", f"open data commons attribution {_LICENSE_PATTERN}", "1.0"),
    ("pddl", f"public domain dedication (?:and )?{_LICENSE_PATTERN}", "1.0"),
    (
        "cdla-permissive",
        f"community data {_LICENSE_PATTERN} agreement permissive",
        "1.0 2.0",
    ),
    ("cdla-sharing", f"community data {_LICENSE_PATTERN} agreement sharing", "1.0"),
    ("ogl", f"open government {_LICENSE_PATTERN}", "1.0 2.0 3.0"),
    ("opl", f"open publication {_LICENSE_PATTERN}", "1.0"),
    ("etalab", "licence ouverte", "2.0"),
    ("lal", "licence art libre", "1.2 1.3"),
    ("dl-de-by", "datenlizenz deutschland namensnennung", "2.0"),
    ("dl-de-zero", "datenlizenz deutschland zero", "2.0"),
    ("openrail", "creativeml open ?rail(?: m)?", ""),
    ("openrail", "bigscience (?:open ?rail(?: m)?|bloom rail)", ""),
    ("cc0", "creative commons (?:zero|cc0)", "1.0"),
    ("public-domain", "public domain mark", ""),
]

# Abbreviations that identify a licence even without a version, mapped to their versions.
_ABBREVIATIONS = {
    "agpl": "3.0",
    "lgpl": "2.1 2.0 3.0",
    "gpl": "1.0 2.0 3.0",
    "gfdl": "1.2 1.3",
    "cddl": "1.1 1.0",
    "eupl": "1.1 1.2",
    "sspl": "1.0",
    "odbl": "1.0",
    "cc0": "1.0",
    "0bsd": "",
    "wtfpl": "",
    "unlicense": "",
}

# Short names that identify a licence only when followed by a version.
_AMBIGUOUS_NAMES = {
    "apache": "2.0",
    "mpl": "1.1 2.0",
    "epl": "1.0 2.0",
    "ofl": "1.1",
    "afl": "3.0",
    "osl": "3.0",
}

# The Creative Commons conditions, abbreviated and spelled out.
_CC_CONDITIONS = {
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:ative)?s?(?: works)?",
    "sa": "share ?alike",
}
_CC_CONDITION_SETS = [("nc", "nd"), ("nc", "sa"), ("nc",), ("nd",), ("sa",), ()]

# Excerpts from licence texts and standard notices.
_LICENSE_TEXT_PATTERNS = [
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "permission notice shall be included in all copies or substantial portions of the software",
    ),
    (
        "isc",
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    ),
    (
        "hpnd",
        "permission to use copy modify (?:and )?distribute (?:and sell )?this software and its documentation",
    ),
    (
        "bsl-1.0",
        "permission is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "ofl",
        "permission is hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "zlib",
        "permission is granted to anyone to use this software for any purpose including commercial",
    ),
    ("zlib", "altered source versions must be plainly marked as such"),
    ("gfdl", "permission is granted to copy distribute and or modify this document"),
    (
        "gfdl",
        "invariant sections (?:with )?no front cover texts and (?:with )?no back cover texts",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
    (
        "bsd-3-clause",
        "endorse or promote products derived from this software without specific prior written",
    ),
    (
        "bsd-4-clause",
        "advertising materials mentioning features or use of this software must display",
    ),
    (
        "apache-2.0",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "unless required by applicable law or agreed to in writing software distributed under",
    ),
    ("mpl-2.0", "copy of the mpl was not distributed with this file"),
    ("mpl-2.0", "incompatible with secondary licenses as defined by"),
    ("agpl-3.0", "remote network interaction use with the gnu general public license"),
    (
        "gpl-3.0",
        "copyleft license for software and other kinds of works the licenses for most",
    ),
    (
        "classpath-exception",
        "linking this library statically or dynamically with other modules is making",
    ),
    ("gcc-exception", "gcc runtime library exception"),
    ("llvm-exception", "llvm exceptions?"),
    ("commons-clause", "commons clause license condition"),
    (
        "artistic",
        "redistribute it and or modify it under the same terms as perl itself",
    ),
    ("unlicense", "unencumbered software released into the public domain"),
    ("cc0", "waived all copyright and related or neighbou?ring rights"),
    ("cc0", "dedicated all copyright and related and neighbou?ring rights"),
    ("beerware", "beer ?ware license"),
    ("json", "software shall be used for good not evil"),
    (
        "blessing",
        "disclaims copyright to this source code in place of a legal notice here is a blessing",
    ),
    (
        "fsfap",
        "copying and distribution of this file with or without modification are permitted in any medium",
    ),
    ("fsful", "unlimited permission to copy (?:and or )?distribute (?:and modify )?it"),
    (
        "openssl",
        "software developed by the openssl project for use in the openssl toolkit",
    ),
    ("ijg", "based in part on the work of the independent jpeg group"),
    (
        "epl-1.0",
        "accompanying program is provided under the terms of this eclipse public license",
    ),
    ("cddl", "include this cddl header in each file"),
    (
        "ms-pl",
        "license governs use of the accompanying software if you use the software you accept",
    ),
    ("x11", "x consortium shall not be used in advertising or otherwise to promote"),
    (
        "bsd-3-clause-clear",
        "express or implied licenses to any party s patent rights are granted",
    ),
    ("ofl", "reserved font names?"),
    ("lppl", "lppl maintenance status"),
    (
        "fair",
        "usage of the works is permitted provided that this instrument is retained with the works",
    ),
    (
        "bison-exception",
        "larger work that contains part or all of the bison parser skeleton",
    ),
    (
        "font-exception",
        "embed this font or unaltered portions of this font into the document",
    ),
    ("public-domain", "released (?:in)?to the public domain"),
    ("public-domain", "dedicated to the public domain"),
    ("public-domain", "placed in(?:to)? the public domain"),
]

# URLs of licence texts.
_URL_PATTERNS = [
    ("apache-2.0", "apache org licenses license 2 0"),
    ("agpl", "gnu org licenses agpl"),
    ("lgpl", "gnu org (?:licenses (?:old licenses )?lgpl|copyleft lesser)"),
    ("gpl", "gnu org (?:licenses (?:old licenses )?|copyleft )gpl"),
    ("gfdl", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource org licenses? mit"),
    ("isc", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org licenses? bsd 3 clause"),
    ("mpl-2.0", "mozilla org mpl 2 0"),
    ("epl-1.0", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost org license 1 0"),
    ("ofl", "sil org ofl"),
    ("odbl", "opendatacommons org licenses odbl"),
    ("cc0-1.0", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons org publicdomain mark"),
]

# "All rights reserved" and similar proprietary notices.
_RIGHTS_RESERVED_PATTERNS = [
    "rights reserved",
    "rechte vorbehalten",
    "droits réservés",
    "derechos reservados",
    "diritti riservati",
    "direitos reservados",
    "proprietary and confidential",
    "unauthorized (?:copying|reproduction|distribution) (?:[^ ]+ ){0,6}is (?:strictly )?prohibited",
    "reproduced (?:[^ ]+ ){0,16}without (?:the )?(?:prior |express ){1,3}written (?:permission|consent)",
]


def _build_versioned_rules(
    label: str, name: str, versions: str, priority: int, confidence: float
) -> Iterator[LicenseRule]:
    """Yield one rule per version. "2.0" also matches a bare "2", so it must be listed after "2.1"."""
    for version in versions.split():
        major, minor = version.split(".")
        version_pattern = f"{major}(?: 0)?" if minor == "0" else f"{major} {minor}"
        version_prefix = "(?:as published by the free software foundation (?:either )?)?(?:version |ver |v ?)?"
        yield LicenseRule(
            f"{label}-{version}",
            f"{name} {version_prefix}{version_pattern}",
            priority,
            confidence,
        )


def _generate_creative_commons_patterns() -> Iterator[tuple[str, str, str]]:
    for conditions in _CC_CONDITION_SETS:
        label = "-".join(["cc-by", *conditions])
        versions = "2.5 2.0 3.0 4.0"
        yield label, " ".join(["cc by", *conditions]), versions
        yield label, " ".join(
            ["creativecommons org licenses by", *conditions]
        ), versions
        yield label, " ".join(
            ["creative commons attribution", *map(_CC_CONDITIONS.get, conditions)]
        ), versions


def _build_default_rules() -> Iterator[LicenseRule]:
    yield from (
        LicenseRule(label, pattern, 60, 0.99)
        for label, pattern in _LICENSE_TEXT_PATTERNS
    )
    yield from (
        LicenseRule(label, pattern, 50, 0.97) for label, pattern in _URL_PATTERNS
    )
    for label, name, versions in [
        *_LICENSE_NAMES,
        *_generate_creative_commons_patterns(),
    ]:
        yield from _build_versioned_rules(label, name, versions, 45, 0.95)
        yield LicenseRule(label, name, 40, 0.85)
    for name, versions in (_ABBREVIATIONS | _AMBIGUOUS_NAMES).items():
        yield from _build_versioned_rules(name, name, versions, 30, 0.8)
    for name in ("agpl", "lgpl", "gpl"):
        for version in _ABBREVIATIONS[name].split():
            yield LicenseRule(
                f"{name}-{version}",
                f"{name}v{version.removesuffix('.0').replace('.', ' ')}",
                30,
                0.8,
            )
    yield from (LicenseRule(name, name, 20, 0.6) for name in _ABBREVIATIONS)
    yield from (
        LicenseRule("proprietary", pattern, 10, 0.5)
        for pattern in _RIGHTS_RESERVED_PATTERNS
    )


RULES = tuple(_build_default_rules())
