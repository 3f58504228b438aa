"""Signatures of software and content licences.

A line reads ``label | confidence | keyword | pattern``.  In a pattern a space
stands for any run of characters that belong to no word, and a pattern matches
whole words only.  Every match contains the keyword's words in a row: a text
without them is not searched for that line.  Earlier lines win over later ones
where both are equally specific.
"""

from __future__ import annotations

#: Phrases whose label is always reported, whatever else covers them.
BASE_PHRASES = """
mit | 1.0 | mit license | under the mit license
apache-2 | 1.0 | apache license | apache license version 2
cc-by-nc | 1.0 | cc by | cc by nc
"""

SIGNATURES = r"""
mit | 0.99 | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | 0.95 | licen | spdx license identifier mit
mit | 0.95 | licen | (?:licensed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?mit licen[cs]e
mit | 0.9 | licen | the mit licen[cs]e(?: mit)?
mit | 0.8 | licen | mit licen[cs]ed?
mit | 0.8 | licen | licen[cs]e mit
mit-0 | 0.95 | no attribution | mit no attribution
x11 | 0.9 | x11 | x11 licen[cs]e
isc | 0.95 | isc | spdx license identifier isc
isc | 0.9 | isc | (?:the )?isc licen[cs]e
isc | 0.95 | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided
0bsd | 0.95 | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
0bsd | 0.9 | bsd | (?:0bsd|bsd zero clause(?: licen[cs]e)?|zero clause bsd)
bsd-4-clause | 0.95 | advertising materials | all advertising materials mentioning features or use of this software must display
bsd-4-clause | 0.9 | bsd | (?:4|four) clause bsd(?: licen[cs]e)?
bsd-4-clause | 0.9 | bsd | bsd 4 clause(?: licen[cs]e)?
bsd-3-clause | 0.95 | endorse or promote | neither the name of .{1,120}? may be used to endorse or promote products
bsd-3-clause | 0.9 | bsd | (?:3|three) clause bsd(?: licen[cs]e)?
bsd-3-clause | 0.9 | bsd | bsd 3 clause(?: licen[cs]e)?
bsd-3-clause | 0.85 | bsd | (?:new|revised|modified) bsd licen[cs]e
bsd-2-clause | 0.9 | bsd | (?:2|two) clause bsd(?: licen[cs]e)?
bsd-2-clause | 0.9 | bsd | bsd 2 clause(?: licen[cs]e)?
bsd-2-clause | 0.85 | bsd | (?:simplified|freebsd) bsd licen[cs]e
bsd | 0.8 | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd | 0.7 | bsd | bsd (?:style )?licen[cs]ed?
apache-2 | 0.95 | apache | spdx license identifier apache 2 0
apache-2 | 0.95 | apache.org | https? www apache org licenses license 2 0
apache-2 | 0.95 | apache | apache licen[cs]e version 2(?: 0)?
apache-2 | 0.9 | apache | apache (?:software )?licen[cs]e v?2(?: 0)?
apache-2 | 0.85 | apache | apache 2 0 licen[cs]ed?
apache-1.1 | 0.9 | apache | apache (?:software )?licen[cs]e (?:version )?1 1
apache-1 | 0.9 | apache | apache (?:software )?licen[cs]e (?:version )?1 0
apache | 0.6 | apache | apache (?:software )?licen[cs]ed?
mpl-2 | 0.95 | mozilla | (?:subject to|under) the terms of the mozilla public licen[cs]e v 2 0
mpl-2 | 0.9 | mozilla | mozilla public licen[cs]e (?:version |v )?2(?: 0)?
mpl-2 | 0.9 | mpl | mpl 2 0
mpl-1.1 | 0.9 | mozilla | mozilla public licen[cs]e (?:version |v )?1 1
mpl-1.1 | 0.9 | mpl | mpl 1 1
mpl-1 | 0.9 | mozilla | mozilla public licen[cs]e (?:version |v )?1 0
mpl | 0.7 | mozilla | mozilla public licen[cs]e
npl | 0.9 | netscape | netscape public licen[cs]e
epl-2 | 0.9 | eclipse | eclipse public licen[cs]e (?:version |v )?2(?: 0)?
epl-1 | 0.9 | eclipse | eclipse public licen[cs]e (?:version |v )?1(?: 0)?
epl | 0.7 | eclipse | eclipse public licen[cs]e
edl-1 | 0.9 | eclipse | eclipse distribution licen[cs]e
cddl-1.1 | 0.9 | common development | common development and distribution licen[cs]e (?:cddl )?(?:version |v )?1 1
cddl-1 | 0.9 | common development | common development and distribution licen[cs]e (?:cddl )?(?:version |v )?1 0
cddl | 0.7 | common development | common development and distribution licen[cs]e
cpl-1 | 0.8 | common public | common public licen[cs]e(?: version 1 0)?
ipl-1 | 0.8 | ibm public | ibm public licen[cs]e(?: version 1 0)?
cpal-1 | 0.9 | common public attribution | common public attribution licen[cs]e
eupl-1.2 | 0.9 | european union public | european union public licen[cs]e (?:version |v )?1 2
eupl-1.1 | 0.9 | european union public | european union public licen[cs]e (?:version |v )?1 1
eupl | 0.7 | european union public | european union public licen[cs]e
osl-3 | 0.9 | open software | open software licen[cs]e (?:version |v )?3(?: 0)?
osl | 0.7 | open software | open software licen[cs]e
afl-3 | 0.9 | academic free | academic free licen[cs]e (?:version |v )?3(?: 0)?
afl | 0.7 | academic free | academic free licen[cs]e
ecl-2 | 0.8 | educational community | educational community licen[cs]e
artistic-2 | 0.9 | artistic | artistic licen[cs]e (?:version |v )?2(?: 0)?
artistic-1 | 0.7 | artistic | artistic licen[cs]e
perl | 0.85 | perl itself | under the same terms as perl itself
boost-1 | 0.9 | boost | boost software licen[cs]e(?: version 1 0)?
zlib | 0.9 | zlib | zlib(?: libpng)? licen[cs]e
zlib | 0.95 | as is | this software is provided as is without any express or implied warranty in no event will the authors be held liable
libpng | 0.8 | libpng | libpng licen[cs]e
unlicense | 0.95 | unencumbered | this is free and unencumbered software released into the public domain
unlicense | 0.9 | unlicense | (?:the )?unlicense
wtfpl | 0.95 | what the fuck | do what the fuck you want to public licen[cs]e
wtfpl | 0.9 | wtfpl | wtfpl
beerware | 0.9 | beer | (?:the )?beer ?ware licen[cs]e
postgresql | 0.9 | postgresql | postgresql licen[cs]e
python-2 | 0.9 | python | python software foundation licen[cs]e(?: version 2)?
python-2 | 0.7 | psf | psf licen[cs]e
php-3.01 | 0.9 | php | php licen[cs]e version 3 01
php-3 | 0.8 | php | php licen[cs]e
ruby | 0.8 | ruby | ruby licen[cs]e
openssl | 0.9 | openssl | openssl licen[cs]e
curl | 0.8 | curl | curl licen[cs]e
ncsa | 0.9 | ncsa | (?:university of illinois )?ncsa open source licen[cs]e
ntp | 0.8 | ntp | ntp licen[cs]e
w3c | 0.9 | w3c | w3c software (?:notice and )?licen[cs]e
icu | 0.8 | icu | icu licen[cs]e
unicode | 0.9 | unicode | unicode (?:inc )?licen[cs]e(?: agreement)?
vim | 0.8 | vim | vim licen[cs]e
tcl | 0.8 | tcl | tcl(?: tk)? licen[cs]e
lppl-1.3 | 0.9 | latex project | latex project public licen[cs]e (?:version |v )?1 3c?
lppl | 0.7 | latex project | latex project public licen[cs]e
ofl-1.1 | 0.9 | open font | sil open font licen[cs]e(?: version 1 1)?
ofl-1.1 | 0.8 | open font | open font licen[cs]e
upl-1 | 0.9 | universal permissive | universal permissive licen[cs]e
ms-pl | 0.9 | microsoft public | microsoft public licen[cs]e
ms-rl | 0.9 | microsoft reciprocal | microsoft reciprocal licen[cs]e
apsl-2 | 0.9 | apple public | apple public source licen[cs]e
qpl-1 | 0.8 | q public | q public licen[cs]e
sleepycat | 0.9 | sleepycat | sleepycat licen[cs]e
sspl-1 | 0.9 | server side public | server side public licen[cs]e
busl-1.1 | 0.9 | business source | business source licen[cs]e
elastic-2 | 0.9 | elastic | elastic licen[cs]e(?: 2 0)?
commons-clause | 0.9 | commons clause | commons clause(?: licen[cs]e condition)?
polyform | 0.9 | polyform | polyform (?:noncommercial|small business|shield|strict|perimeter) licen[cs]e
json | 0.9 | not evil | the software shall be used for good not evil
mulan-psl-2 | 0.9 | mulan | mulan (?:psl|permissive software licen[cs]e) v?2
cecill | 0.9 | cecill | cecill(?: [abc])?(?: free software)?(?: licen[cs]e)?
odbl-1 | 0.9 | open database | open (?:data commons )?(?:open )?database licen[cs]e
odc-by-1 | 0.9 | open data commons | open data commons attribution licen[cs]e
pddl-1 | 0.9 | public domain dedication | (?:open data commons )?public domain dedication and licen[cs]e
cdla-permissive | 0.9 | community data | community data licen[cs]e agreement permissive
cdla-sharing | 0.9 | community data | community data licen[cs]e agreement sharing
ogl-3 | 0.9 | open government | open government licen[cs]e (?:version |v )?3(?: 0)?
ogl | 0.8 | open government | open government licen[cs]e
openrail | 0.9 | rail | (?:creative ?ml |bigscience |bigcode )?open rail(?: m)?(?: licen[cs]e)?
llama-community | 0.9 | community license | llama [1-9](?: [0-9])? community licen[cs]e(?: agreement)?
gfdl-1.3 | 0.9 | free documentation | gnu free documentation licen[cs]e (?:version |v )?1 3
gfdl-1.2 | 0.9 | free documentation | gnu free documentation licen[cs]e (?:version |v )?1 2
gfdl | 0.8 | free documentation | gnu free documentation licen[cs]e
cc0 | 0.95 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0 | 0.9 | creativecommons | creativecommons org publicdomain zero
cc0 | 0.85 | creative commons | creative commons (?:zero|public domain dedication)
public-domain | 0.7 | public domain | (?:released|placed|dedicated|donated) (?:in|into|to) the public domain
proprietary | 0.8 | proprietary | proprietary and confidential
proprietary | 0.8 | copying of this file | unauthorized copying of this file
all-rights-reserved | 0.6 | all rights reserved | all rights reserved
"""

_GNU = {"gpl": "general", "lgpl": "(?:lesser|library) general", "agpl": "affero general"}
_GNU_VERSIONS = {"gpl": ("1", "2", "3"), "lgpl": ("2", "2.1", "3"), "agpl": ("1", "3")}
_CC_PARTS = {"by": "attribution", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?", "sa": "share ?alike"}
_CC_KINDS = ("by-nc-sa", "by-nc-nd", "by-nc", "by-sa", "by-nd", "by")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def family_signatures() -> list[tuple[str, float, str, str]]:
    """Licences that come in versions: the GNU family and the Creative Commons family."""
    lines = []
    for short, name in _GNU.items():
        full, key = f"(?:gnu )?{name} public licen[cs]e", "general public"
        for version in reversed(_GNU_VERSIONS[short]):
            number = version.replace(".", " ") + ("" if "." in version else "(?: 0)?")
            by = f"(?:as published by the free software foundation )?(?:either )?(?:version |v )?{number}"
            for ending, suffix in (("-or-later", " (?:of the licen[cs]e )?or (?:at your option )?(?:any )?later(?: version)?"),
                                   ("", "")):
                lines.append((f"{short}-{version}{ending}", 0.95, key, f"{full} {by}{suffix}"))
                spdx = " (?:or later|plus)" if ending else "(?: only)?"
                lines.append((f"{short}-{version}{ending}", 0.9, short, f"(?:gnu )?{short} ?v?{number}{spdx}"))
        lines.append((short, 0.75, key, full))
        lines.append((short, 0.6, short, f"(?:gnu )?{short} licen[cs]ed?"))
    for kind in _CC_KINDS:
        parts = kind.split("-")
        words = " ".join(_CC_PARTS[p] for p in parts)
        for version in _CC_VERSIONS:
            number = version.replace(".", " ")
            lines.append((f"cc-{kind}-{version}", 0.95, "cc by", f"cc {' '.join(parts)} {number}"))
            lines.append((f"cc-{kind}-{version}", 0.95, "creative commons",
                          f"creative commons {words} {number}(?: international| unported| generic)?(?: licen[cs]e)?"))
            lines.append((f"cc-{kind}-{version}", 0.95, "creativecommons",
                          f"creativecommons org licenses {' '.join(parts)} {number}"))
        lines.append((f"cc-{kind}", 0.85, "cc by", f"cc {' '.join(parts)}"))
        lines.append((f"cc-{kind}", 0.85, "creative commons", f"creative commons {words}(?: licen[cs]e)?"))
    return lines


def parsed(lines: str) -> list[tuple[str, float, str, str]]:
    """(label, confidence, keyword, pattern) of each line."""
    fields = [[part.strip() for part in line.split(" | ", 3)] for line in lines.strip().splitlines()]
    return [(label, float(confidence), keyword, pattern) for label, confidence, keyword, pattern in fields]


def all_signatures() -> list[tuple[str, float, str, str]]:
    """Every signature but the base phrases, in order."""
    return parsed(SIGNATURES) + family_signatures()
