"""Signature rules for detecting licenses and other terms of use.

Each pattern is a regular expression over normalized text (lowercase words separated by single
spaces), so version 2.0 is written ``2 0``. A pattern must start with a literal word, which is used
as its prefilter keyword. Rules are ordered by priority, then from most to least specific.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseRule:
    """A license detection rule. ``base`` marks the literal phrases that are always reported."""

    label: str
    pattern: str
    priority: int
    confidence: float
    base: bool = False

    def __post_init__(self) -> None:
        if not self.keyword.isalnum():
            raise ValueError(
                f"A pattern must start with a literal word: {self.pattern!r}"
            )

    @property
    def keyword(self) -> str:
        """The pattern's first word, used to find candidate match positions."""
        return self.pattern.replace("( ", " ").partition(" ")[0]


def _version_pattern(major: int, minor: int = 0) -> str:
    """Build a regex for a version suffix such as ``2.0``, ``v2``, ``version 2.0`` or ``v. 2.1``."""
    return f" (version |ver |v ?)?{major}" + (f" {minor}" if minor else "( 0)?")


_LICENSE = "licen[cs]e"
_GPL = f"general public {_LICENSE}"
_PUBLISHED_BY_FSF = "( as published by the free software foundation)?( either)?"
_OR_LATER = (
    f"( of the {_LICENSE})? or( at your option)?( any)? (later|newer|higher)( version)?"
)
_LICENSED_UNDER = "(licensed|released|distributed|available) under( the| an?)? [^ ]+"
_PERMISSION_GRANTED = "permission is hereby granted free of charge to any person"
_USE_PROHIBITED = "(copying|reproduction|use)( [^ ]+){0,8} is( strictly)? prohibited"
_CC = "creative commons attribution"
_CC_VERSION = "( [1-4] [05])?( international| unported| generic)?"
_CC_URL = "creativecommons org licenses by"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(s|atives|ative works)"

# Negations that override an adjacent license name.
_NEGATION_PATTERNS = (
    ("disclaimed", f"not( currently)? {_LICENSED_UNDER}"),
    ("disclaimed", f"longer {_LICENSED_UNDER}"),
    (
        "disclaimed",
        "not covered by( the| an?)? (gnu|[al]?gpl|apache|mit|bsd|cc|creative)",
    ),
    (
        "disclaimed",
        "incompatible with( the)? (gnu|[al]?gpl(v[23])?|apache|mit|bsd|cc|creative)",
    ),
    ("disclaimed", "not in the public domain"),
)

# Excerpts from license texts and standard headers.
_LICENSE_TEXT_PATTERNS = (
    ("mit", f"{_PERMISSION_GRANTED} obtaining a copy"),
    (
        "mit",
        "above copyright notice and this permission notice shall be included in all copies",
    ),
    ("boost", f"{_PERMISSION_GRANTED} or organization obtaining"),
    ("ofl", f"{_PERMISSION_GRANTED} obtaining a copy of the font"),
    (
        "isc",
        "permission to use copy modify and( or)? distribute this software for any purpose",
    ),
    (
        "hpnd",
        "permission to use copy modify( and)? distribute( and sell)? this software and its",
    ),
    (
        "zlib",
        "permission is granted to anyone to use this software for any purpose including",
    ),
    ("zlib", "altered source versions must be plainly marked as such"),
    (
        "gfdl",
        "permission is granted to copy distribute and or modify this document under",
    ),
    (
        "fsf-all-permissive",
        "copying and distribution of this file with or without modification",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are",
    ),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
    (
        "bsd-3-clause",
        "neither the name of( [^ ]+){1,10} nor the names of its contributors may be",
    ),
    (
        "bsd-4-clause",
        "advertising materials mentioning features or use of this software must",
    ),
    (
        "apache-2.0",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "unless required by applicable law or agreed to in writing software",
    ),
    (
        "mpl-2.0",
        "source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    ("mpl-2.0", "source code form is incompatible with secondary licenses"),
    ("unlicense", "free and unencumbered software released into the public domain"),
    ("cc0", "waived all copyright and related or neighbou?ring rights"),
    (
        "cc0",
        "dedicated all copyright and related and neighbou?ring rights to this software",
    ),
    ("json", "software shall be used for good not evil"),
    ("beerware", "think this stuff is worth it you can buy me a beer in return"),
    ("blessing", "author disclaims copyright to this source code"),
    ("unicode", "unicode inc license agreement data files and software"),
    ("gutenberg", "ebook is for the use of anyone anywhere( [^ ]+){0,12} at no cost"),
    (
        "ogl",
        "contains public sector information licensed under the open government licence",
    ),
    ("us-government-work", "work of the (united states|u s)( federal)? government"),
    (
        "proprietary",
        "part of this (publication|book|work|document) may be (reproduced|copied)",
    ),
    ("proprietary", f"unauthorized {_USE_PROHIBITED}"),
    ("proprietary", f"unauthorised {_USE_PROHIBITED}"),
    (
        "proprietary",
        "material may not be published broadcast rewritten or redistributed",
    ),
)

# License URLs.
_URL_PATTERNS = (
    ("apache-2.0", "apache org licenses license 2 0"),
    ("apache-1.1", "apache org licenses license 1 1"),
    ("agpl-3.0", "gnu org licenses agpl( 3 0)?"),
    ("lgpl-2.1", "gnu org licenses( old licenses)? lgpl 2 1"),
    ("lgpl-3.0", "gnu org licenses lgpl( 3 0)?"),
    ("gpl-2.0", "gnu org licenses( old licenses)? gpl 2 0"),
    ("gpl-3.0", "gnu org licenses gpl( 3 0)?"),
    ("gfdl", "gnu org (licenses|copyleft) fdl"),
    ("cc-by-nc-nd", f"{_CC_URL} nc nd"),
    ("cc-by-nc-sa", f"{_CC_URL} nc sa"),
    ("cc-by-nc", f"{_CC_URL} nc"),
    ("cc-by-nd", f"{_CC_URL} nd"),
    ("cc-by-sa", f"{_CC_URL} sa"),
    ("cc-by", _CC_URL),
    ("cc0", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons org publicdomain mark"),
    ("mit", "opensource org licenses? mit"),
    ("isc", "opensource org licenses? isc"),
    ("bsd-2-clause", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource org licenses? bsd 3 clause"),
    ("mpl-2.0", "mozilla org( en us)? mpl 2 0"),
    ("epl-1.0", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org legal epl (2 0|v20)"),
    ("boost", "boost org license 1 0"),
    ("odbl", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons org licenses pddl"),
    ("ofl", "sil org ofl"),
    ("ogl", "nationalarchives gov uk doc open government licence"),
    ("unlicense", "unlicense org"),
)

# License names and identifiers.
_NAME_PATTERNS = (
    (
        "agpl-3.0-or-later",
        f"gnu affero {_GPL}{_PUBLISHED_BY_FSF}{_version_pattern(3)}{_OR_LATER}",
    ),
    ("agpl-3.0-or-later", f"agpl{_version_pattern(3)}{_OR_LATER}"),
    ("agpl-3.0", f"gnu affero {_GPL}{_PUBLISHED_BY_FSF}{_version_pattern(3)}"),
    ("agpl-3.0", f"agpl{_version_pattern(3)}( only)?"),
    ("agpl-3.0", "agplv3"),
    ("agpl", f"affero (gpl|{_GPL})"),
    (
        "lgpl-3.0-or-later",
        f"gnu lesser {_GPL}{_PUBLISHED_BY_FSF}{_version_pattern(3)}{_OR_LATER}",
    ),
    ("lgpl-3.0-or-later", f"lgpl{_version_pattern(3)}{_OR_LATER}"),
    ("lgpl-3.0", f"gnu lesser {_GPL}{_PUBLISHED_BY_FSF}{_version_pattern(3)}"),
    ("lgpl-3.0", f"lgpl{_version_pattern(3)}( only)?"),
    ("lgpl-3.0", "lgplv3"),
    (
        "lgpl-2.1-or-later",
        f"gnu lesser {_GPL}{_PUBLISHED_BY_FSF}{_version_pattern(2, 1)}{_OR_LATER}",
    ),
    ("lgpl-2.1-or-later", f"lgpl{_version_pattern(2, 1)}{_OR_LATER}"),
    ("lgpl-2.1", f"gnu lesser {_GPL}{_PUBLISHED_BY_FSF}{_version_pattern(2, 1)}"),
    ("lgpl-2.1", f"lgpl{_version_pattern(2, 1)}( only)?"),
    ("lgpl-2.1", "lgplv2 1"),
    ("lgpl-2.0", f"gnu library {_GPL}{_PUBLISHED_BY_FSF}{_version_pattern(2)}"),
    ("lgpl-2.0", f"lgpl{_version_pattern(2)}( only)?"),
    ("lgpl", f"lesser (gpl|{_GPL})"),
    ("lgpl", f"library {_GPL}"),
    (
        "gpl-3.0-or-later",
        f"gnu {_GPL}{_PUBLISHED_BY_FSF}{_version_pattern(3)}{_OR_LATER}",
    ),
    ("gpl-3.0-or-later", f"gpl{_version_pattern(3)}{_OR_LATER}"),
    ("gpl-3.0-or-later", f"gplv3{_OR_LATER}"),
    ("gpl-3.0", f"gnu {_GPL}{_PUBLISHED_BY_FSF}{_version_pattern(3)}"),
    ("gpl-3.0", f"gpl{_version_pattern(3)}( only)?"),
    ("gpl-3.0", "gplv3"),
    (
        "gpl-2.0-or-later",
        f"gnu {_GPL}{_PUBLISHED_BY_FSF}{_version_pattern(2)}{_OR_LATER}",
    ),
    ("gpl-2.0-or-later", f"gpl{_version_pattern(2)}{_OR_LATER}"),
    ("gpl-2.0-or-later", f"gplv2{_OR_LATER}"),
    ("gpl-2.0", f"gnu {_GPL}{_PUBLISHED_BY_FSF}{_version_pattern(2)}"),
    ("gpl-2.0", f"gpl{_version_pattern(2)}( only)?"),
    ("gpl-2.0", "gplv2"),
    ("gpl-1.0", f"gnu {_GPL}{_PUBLISHED_BY_FSF}{_version_pattern(1)}"),
    ("gpl", "gnu general public licence"),
    ("gpl", "licence publique générale gnu"),
    ("gpl", "licencia pública general( de)? gnu"),
    ("gfdl", f"gnu free documentation {_LICENSE}"),
    ("classpath-exception", "classpath exception"),
    ("gcc-exception", "gcc runtime library exception"),
    ("llvm-exception", "llvm exceptions?"),
    (
        "apache-2.0",
        f"apache( software)?( {_LICENSE})?{_version_pattern(2)}( {_LICENSE})?(?! [0-9])",
    ),
    ("apache-1.1", f"apache( software)? {_LICENSE}{_version_pattern(1, 1)}"),
    ("apache-1.0", f"apache( software)? {_LICENSE}{_version_pattern(1)}"),
    ("apache", f"apache (licence|lizenz|software {_LICENSE})"),
    ("mit-0", "mit (0|no attribution)"),
    ("mit", f"mit (licence|licensed|lizenz|style {_LICENSE}|x11 {_LICENSE})"),
    ("mit", "license( identifier)? mit(?! (0|license))"),
    ("mit", "licence mit"),
    ("mit", "licencia mit"),
    ("mit", f"expat {_LICENSE}"),
    ("x11", f"x11 {_LICENSE}"),
    ("0bsd", "0bsd"),
    ("0bsd", "bsd zero clause"),
    ("bsd-2-clause", "bsd (2|two) clause"),
    ("bsd-2-clause", f"simplified bsd( {_LICENSE})?"),
    ("bsd-2-clause", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", "bsd (3|three) clause"),
    ("bsd-3-clause", f"new bsd {_LICENSE}"),
    ("bsd-3-clause", f"modified bsd {_LICENSE}"),
    ("bsd-3-clause", f"revised bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd (4|four) clause"),
    ("bsd-4-clause", f"original bsd {_LICENSE}"),
    ("bsd", f"bsd( style| like)? {_LICENSE}d?"),
    ("isc", f"isc {_LICENSE}"),
    ("zlib", f"zlib( libpng)? {_LICENSE}"),
    ("boost", f"boost software {_LICENSE}"),
    ("boost", "bsl 1 0"),
    ("mpl-2.0", f"mozilla public {_LICENSE}{_version_pattern(2)}"),
    ("mpl-2.0", f"mpl{_version_pattern(2)}"),
    ("mpl-1.1", f"mozilla public {_LICENSE}{_version_pattern(1, 1)}"),
    ("mpl-1.1", f"mpl{_version_pattern(1, 1)}"),
    ("mpl", f"mozilla public {_LICENSE}"),
    ("npl", f"netscape public {_LICENSE}"),
    ("epl-2.0", f"eclipse public {_LICENSE}{_version_pattern(2)}"),
    ("epl-2.0", "epl 2 0"),
    ("epl-1.0", f"eclipse public {_LICENSE}{_version_pattern(1)}"),
    ("epl-1.0", "epl 1 0"),
    ("epl", f"eclipse public {_LICENSE}"),
    ("edl", f"eclipse distribution {_LICENSE}"),
    ("cpl", f"common public {_LICENSE}"),
    ("cpal", f"common public attribution {_LICENSE}"),
    ("cddl", f"common development and distribution {_LICENSE}"),
    ("cddl", "cddl 1 [01]"),
    ("eupl", f"european union public {_LICENSE}"),
    ("eupl", "eupl (v ?)?1 [012]"),
    ("cecill", "cecill (b|c|(v ?)?[12]( [01])?)"),
    ("artistic-2.0", f"artistic {_LICENSE}{_version_pattern(2)}"),
    ("artistic-1.0", f"perl artistic {_LICENSE}"),
    ("perl", "same terms as perl( 5)? itself"),
    ("psf", f"python software foundation {_LICENSE}"),
    ("psf", f"psf {_LICENSE}"),
    ("php", f"php {_LICENSE}"),
    ("ruby", f"ruby {_LICENSE}"),
    ("postgresql", f"postgresql {_LICENSE}"),
    ("openssl", f"openssl {_LICENSE}"),
    ("openldap", f"openldap public {_LICENSE}"),
    ("vim", f"vim {_LICENSE}"),
    ("ncsa", f"ncsa open source {_LICENSE}"),
    ("afl", f"academic free {_LICENSE}"),
    ("osl", f"open software {_LICENSE}"),
    ("ecl", f"educational community {_LICENSE}"),
    ("upl", f"universal permissive {_LICENSE}"),
    ("ms-pl", f"microsoft public {_LICENSE}"),
    ("ms-rl", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", f"apple public source {_LICENSE}"),
    ("ipl", f"ibm public {_LICENSE}"),
    ("spl", f"sun public {_LICENSE}"),
    ("zpl", f"zope public {_LICENSE}"),
    ("lppl", f"latex project public {_LICENSE}"),
    ("w3c", f"w3c (software|document)( and document)?( notice and)? {_LICENSE}"),
    ("nasa", "nasa open source agreement"),
    ("mulan", f"mulan (psl|permissive software {_LICENSE})"),
    ("blue-oak", f"blue oak model {_LICENSE}"),
    ("ofl", f"open font {_LICENSE}"),
    ("cern-ohl", f"cern (ohl|open hardware {_LICENSE})"),
    ("wtfpl", "wtfpl"),
    ("beerware", f"beer ware {_LICENSE}"),
    ("sspl", f"server side public {_LICENSE}"),
    ("busl", f"business source {_LICENSE}"),
    ("elastic", f"elastic {_LICENSE}"),
    ("commons-clause", "commons clause"),
    (
        "polyform",
        "polyform (noncommercial|shield|strict|perimeter|small business|free trial)",
    ),
    ("hippocratic", f"hippocratic {_LICENSE}"),
    ("rail", f"responsible ai {_LICENSE}"),
    ("rail", "creativeml open ?rail"),
    ("cc-by-nc-nd", f"{_CC} {_NC} {_ND}{_CC_VERSION}"),
    ("cc-by-nc-nd", f"cc by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", f"{_CC} {_NC} {_SA}{_CC_VERSION}"),
    ("cc-by-nc-sa", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc", f"{_CC} {_NC}{_CC_VERSION}"),
    ("cc-by-nc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nc", "creative commons namensnennung nicht kommerziell"),
    ("cc-by-nc", f"{_CC} pas d[ ’]utilisation commerciale"),
    ("cc-by-nc", "creative commons (atribución|reconocimiento) no ?comercial"),
    ("cc-by-nd", f"{_CC} {_ND}{_CC_VERSION}"),
    ("cc-by-nd", f"cc by nd{_CC_VERSION}"),
    ("cc-by-sa", f"{_CC} {_SA}{_CC_VERSION}"),
    ("cc-by-sa", f"cc by sa{_CC_VERSION}"),
    (
        "cc-by-sa",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-sa", f"{_CC} partage dans les mêmes conditions"),
    ("cc-by-sa", "creative commons (atribución|reconocimiento) compartir ?igual"),
    ("cc-by", f"{_CC}{_CC_VERSION}"),
    ("cc-by", "creative commons (namensnennung|atribución|reconocimiento)"),
    ("cc0", "cc0( 1 0)?( universal)?"),
    ("cc0", "creative commons (zero|cc0)"),
    ("odbl", f"open database {_LICENSE}"),
    ("odc-by", f"open data commons attribution {_LICENSE}"),
    ("pddl", f"public domain dedication and {_LICENSE}"),
    ("cdla", f"community data {_LICENSE} agreement"),
    ("ogl", f"open government {_LICENSE}"),
    ("etalab", "licence ouverte"),
    ("dl-de", "datenlizenz deutschland"),
    ("free-art", f"free art {_LICENSE}"),
    ("free-art", "licence art libre"),
    ("open-publication", f"open publication {_LICENSE}"),
    ("open-game", f"open game {_LICENSE}"),
    ("gutenberg", f"gutenberg( tm)? {_LICENSE}"),
    ("public-domain", "public domain (mark|dedication)"),
    ("public-domain", "released (in|into|to) the public domain"),
    ("public-domain", "placed (in|into) the public domain"),
    ("public-domain", "dedicated to the public domain"),
    ("all-rights-reserved", "all rights( are)? reserved"),
    ("all-rights-reserved", "alle rechte vorbehalten"),
    ("all-rights-reserved", "alle rechten voorbehouden"),
    ("all-rights-reserved", "tous( les)? droits r[eéÉ]serv[eéÉ]s"),
    ("all-rights-reserved", "todos (los derechos|os direitos) reservados"),
    ("all-rights-reserved", "tutti i diritti( sono)? riservati"),
    ("proprietary", "proprietary and confidential"),
    ("proprietary", "confidential and proprietary"),
    ("proprietary", f"end user {_LICENSE} agreement"),
    ("non-commercial", "non commercial (use|purposes) only"),
    ("non-commercial", "noncommercial (use|purposes) only"),
    ("research-only", "research (use|purposes) only"),
    ("personal-use", "personal use only"),
    ("no-mining", "text and data mining( [^ ]+){0,6} (reserved|prohibited)"),
    (
        "no-training",
        "not be used (for training|to train)( [^ ]+){0,3} (ai|models?|intelligence)",
    ),
)

# Literal phrases that are always reported, regardless of context.
_BASE_PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

# Low-confidence signals: bare abbreviations and generic licensing phrases.
_HINT_PATTERNS = (
    ("agpl", "agpl"),
    ("lgpl", "lgpl"),
    ("gpl", "gpl"),
    ("gpl", _GPL),
    ("gfdl", "gfdl"),
    ("cddl", "cddl"),
    ("eupl", "eupl"),
    ("odbl", "odbl"),
    ("sspl", "sspl"),
    ("rail", "openrail"),
    ("unlicense", "unlicense"),
    ("proprietary", "eula"),
    ("copyleft", "copyleft"),
    ("creative-commons", "creative commons"),
    ("creative-commons", "some rights reserved"),
    ("public-domain", "public domain"),
    ("public-domain", "gemeinfrei"),
    ("public-domain", "domaine public"),
    ("public-domain", "dominio público"),
    ("copyright", "copyright( c| ©)? (19|20)[0-9]{2}"),
    ("copyright", "urheberrechtlich geschützt"),
    ("unknown-license", "spdx license identifier [^ ]+"),
    ("unknown-license", "licensed under( the terms of)?( the| an?)? [^ ]+"),
)

RULES = (
    *(LicenseRule(*rule, priority=4, confidence=0.5) for rule in _NEGATION_PATTERNS),
    *(
        LicenseRule(*rule, priority=3, confidence=1.0)
        for rule in (*_LICENSE_TEXT_PATTERNS, *_URL_PATTERNS)
    ),
    *(LicenseRule(*rule, priority=2, confidence=0.9) for rule in _NAME_PATTERNS),
    *(
        LicenseRule(*rule, priority=2, confidence=0.8, base=True)
        for rule in _BASE_PHRASES
    ),
    *(LicenseRule(*rule, priority=1, confidence=0.4) for rule in _HINT_PATTERNS),
)
