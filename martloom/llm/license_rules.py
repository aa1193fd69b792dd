"""Signature rules for license and copyright statements.

Each line is ``label | keyword | pattern``. Earlier lines take precedence. A
pattern is a regular expression over words joined by single spaces, without
punctuation and in any letter case; it is tried only if the text has the
keyword. ``{v}`` stands for a version number, whose digits follow in the label.
"""

from __future__ import annotations

import re

# Phrases that count as a finding wherever they stand, whatever overlaps them.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Creative Commons elements, with the names used in running text.
CC_ELEMENTS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(?:s|atives|ative works)",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:s|atives|ative works)",
}
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")

SIGNATURES = r"""
agpl-3.0 | affero | gnu affero general public license(?: \S+){0,4} (?:version|v) ?3(?: 0)?
agpl-3.0 | agpl | agpl(?: ?v)? ?3(?: 0)?(?: only| or later)?
agpl-1.0 | affero | affero general public license(?: version)? 1(?: 0)?
agpl | affero | (?:gnu )?affero general public license
lgpl-2.0 | library general | gnu library general public license(?: as published by(?: \S+){1,8})? (?:version|v) ?2(?: 0)?
lgpl-2.1 | lesser general | gnu lesser general public license(?: \S+){0,9} (?:version|v) ?2 1
lgpl-3.0 | lesser general | gnu lesser general public license(?: \S+){0,9} (?:version|v) ?3(?: 0)?
lgpl-2.1 | lgpl | lgpl(?: ?v)? ?2 1(?: only| or later)?
lgpl-3.0 | lgpl | lgpl(?: ?v)? ?3(?: 0)?(?: only| or later)?
lgpl-2.0 | lgpl | lgpl(?: ?v)? ?2(?: 0)?(?: only| or later)?
lgpl | lesser general | (?:gnu )?lesser general public license
lgpl | library general | (?:gnu )?library general public license
lgpl | lgpl | (?:licensed|released|distributed|available) under(?: the)?(?: gnu)? lgpl
gpl-2.0-classpath | classpath exception | general public license(?: \S+){0,12} with(?: the)? classpath exception
gpl-3.0-gcc | runtime library exception | general public license(?: \S+){0,12} gcc runtime library exception
gpl-1.0 | general public | gnu general public license(?: \S+){0,9} (?:version|v) ?1(?: 0)?
gpl-2.0 | general public | gnu general public license(?: \S+){0,9} (?:version|v) ?2(?: 0)?
gpl-3.0 | general public | gnu general public license(?: \S+){0,9} (?:version|v) ?3(?: 0)?
gpl-2.0 | gpl | (?:gnu )?gpl(?: ?v| version)? ?2(?: 0)?(?: only| or later)?
gpl-3.0 | gpl | (?:gnu )?gpl(?: ?v| version)? ?3(?: 0)?(?: only| or later)?
gpl | general public | (?:under the terms of the )?gnu general public license
gpl | gpl | (?:licensed|released|distributed|available) under(?: the)?(?: gnu)? gpl
gfdl-{v} | free documentation | gnu free documentation license(?: \S+){0,4} version {v} | 1.1 1.2 1.3
gfdl | free documentation | gnu free documentation license
gfdl | gfdl | (?:under|the)(?: the)? gfdl
apache-{v} | apache | apache(?: software)?(?: license)?(?: version| v)? {v} | 1.0 1.1 2.0
apache-2.0 | apache | licensed under the apache license version 2 0 the license
apache-2.0 | apache org | www apache org licenses license 2 0
apache | apache | apache(?: software)? license
mit | mit license | (?:the )?mit license(?: mit)?
mit | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy of this software
mit-0 | mit no attribution | mit no attribution(?: license)?
mit | mit | (?:licensed|released|distributed|available) under(?: the)?(?: terms of the)? mit
x11 | x11 license | x11 license
isc | isc license | isc license(?: isc)?
isc | permission to use | permission to use copy modify and or distribute this software for any purpose with or without fee
hpnd | permission to use | permission to use copy modify and distribute this software and its documentation for any purpose
0bsd | zero clause | (?:bsd )?zero clause(?: bsd)?(?: license)?
0bsd | 0bsd | 0bsd
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software
bsd-3-clause | endorse or promote | (?:be )?used to endorse or promote products derived from this software
bsd-2-clause | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted
bsd-{v}-clause | bsd | (?:bsd {v} clause|{v} clause bsd)(?: license)? | 1 2 3 4
bsd-3-clause | bsd | (?:new|modified|revised) bsd license
bsd-2-clause | bsd | (?:simplified|freebsd) bsd license
bsd | bsd license | (?:the )?bsd license
bsd | bsd style license | (?:the )?bsd style license
mpl-{v} | mozilla | mozilla public license(?: version| v)? {v} | 1.0 1.1 2.0
mpl-{v} | mpl | mpl(?: version| v)? {v} | 1.0 1.1 2.0
mpl | mozilla | mozilla public license
epl-{v} | eclipse | eclipse public license(?: version| v)? {v} | 1.0 2.0
epl | eclipse | eclipse public license
edl-1.0 | eclipse | eclipse distribution license(?: version| v)?(?: 1 0)?
cddl-{v} | common development | common development and distribution license(?: \S+)?(?: version| v)? {v} | 1.0 1.1
cddl | common development | common development and distribution license
cpl-1.0 | common public | common public license(?: version| v)?(?: 1 0)?
cpal-1.0 | common public attribution | common public attribution license(?: version| v)?(?: 1 0)?
eupl-{v} | european union public | european union public licen[cs]e(?: \S+)?(?: version| v)? {v} | 1.0 1.1 1.2
eupl | european union public | european union public licen[cs]e
cecill-{v} | cecill | cecill(?: license)?(?: version| v)? {v} | 1.0 2.0 2.1
cecill | cecill | cecill(?: [bc])?(?: license)?
osl-{v} | open software license | open software license(?: version| v)? {v} | 1.0 1.1 2.0 2.1 3.0
osl | open software license | open software license
afl-{v} | academic free | academic free license(?: version| v)? {v} | 1.1 1.2 2.0 2.1 3.0
afl | academic free | academic free license
artistic-{v} | artistic | artistic license(?: version| v)? {v} | 1.0 2.0
artistic | artistic | (?:the )?artistic license
bsl-1.0 | boost | boost software license(?: version| v)?(?: 1 0)?
busl-1.1 | business source | business source license(?: version| v)?(?: 1 1)?
sspl-1.0 | server side public | server side public license(?: version| v)?(?: 1)?
elastic-{v} | elastic license | elastic license(?: version| v)? {v} | 1.0 2.0
elastic | elastic license | (?:the )?elastic license
zlib | zlib | zlib(?: libpng)? license
zlib | as is without any express | this software is provided as is without any express or implied warranty in no event will the authors
libpng | libpng | libpng license(?: version)?(?: 2)?
ijg | independent jpeg group | (?:work of the )?independent jpeg group
openssl | openssl | openssl license
ssleay | ssleay | ssleay license
python-2.0 | python software foundation | python software foundation license(?: version)?(?: 2)?
php-{v} | php license | php license(?: version| v)? {v} | 3.0 3.01
php | php license | php license
ruby | ruby license | (?:the )?ruby license
perl | as perl itself | (?:under )?the same terms as perl itself
postgresql | postgresql licen | postgresql licen[cs]e
vim | vim license | vim license
curl | curl license | curl license
ncsa | illinois | university of illinois(?: ncsa)?(?: open source)? license
w3c | w3c software | w3c software(?: notice)?(?: and)?(?: document)? license
unicode | unicode | unicode(?: inc)? license(?: agreement)?
icu | icu license | icu license
ofl-{v} | open font | (?:sil )?open font license(?: version| v)? {v} | 1.0 1.1
ofl | open font | (?:sil )?open font license
ubuntu-font-1.0 | ubuntu font | ubuntu font licen[cs]e(?: version)?(?: 1 0)?
lppl-{v} | latex project | latex project public license(?: version| v)? {v} | 1.0 1.1 1.2 1.3
lppl | latex project | latex project public license
ms-pl | microsoft public | microsoft public license
ms-rl | microsoft reciprocal | microsoft reciprocal license
apsl-{v} | apple public source | apple public source license(?: version| v)? {v} | 1.0 1.1 1.2 2.0
apsl | apple public source | apple public source license
ipl-1.0 | ibm public | ibm public license(?: version| v)?(?: 1 0)?
npl-{v} | netscape | netscape public license(?: version| v)? {v} | 1.0 1.1
npl | netscape | netscape public license
spl-1.0 | sun public | sun public license(?: version| v)?(?: 1 0)?
qpl-1.0 | q public | q public license(?: version| v)?(?: 1 0)?
rpl-{v} | reciprocal public | reciprocal public license(?: version| v)? {v} | 1.1 1.5
upl-1.0 | universal permissive | universal permissive license(?: version| v)?(?: 1 0)?
mulan-psl-{v} | mulan | mulan permissive software license(?: version| v)? ?{v} | 1 2
odbl-1.0 | open database | open database license(?: \S+)?(?: version| v)?(?: 1 0)?
odc-by-1.0 | open data commons | open data commons attribution license(?: version| v)?(?: 1 0)?
pddl-1.0 | public domain dedication and license | public domain dedication and license
cdla-permissive-{v} | community data | community data license agreement permissive(?: version| v)? {v} | 1.0 2.0
cdla-sharing-1.0 | community data | community data license agreement sharing(?: version| v)?(?: 1 0)?
ogl-uk-{v} | open government | open government licen[cs]e(?: version| v)? ?{v} | 1.0 2.0 3.0
ogl-uk | open government | open government licen[cs]e
etalab-2.0 | etalab | (?:licence ouverte )?etalab(?: 2 0)?
openrail-m | openrail | (?:creativeml |bigcode |bigscience )?openrail(?: m)?(?: license)?
llama-{v} | llama | llama {v} community license(?: agreement)? | 2 3 3.1 3.2 3.3
gemma | gemma terms | gemma terms of use
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | creative commons zero | creative commons zero(?: \S+)?(?: 1 0)?
cc-pdm-1.0 | public domain mark | public domain mark(?: 1 0)?
cc-sampling | sampling plus | (?:creative commons )?sampling plus(?: license)?(?: 1 0)?
creative-commons | creative commons | (?:licensed |released |available )?(?:under )?(?:a |the )?creative commons(?: \S+)? license
unlicense | unlicense | (?:the )?unlicense(?: org)?
unlicense | released into the public | free and unencumbered software released into the public domain
wtfpl | do what the | do what the f\S+ you want to public license
beerware | beerware | (?:the )?beerware license
json | shall be used for good | the software shall be used for good not evil
public-domain | public domain | (?:is|are|was|placed|released|dedicated) (?:in|into|to) the public domain
spdx-{v} | spdx license identifier | spdx license identifier {v}(?: \d+)*+(?: only| or later| clause)*+ | mit isc apache gpl lgpl agpl bsd mpl cc unlicense zlib
proprietary | confidential and proprietary | (?:is |are )?confidential and proprietary(?: information)?
proprietary | proprietary license | (?:under )?(?:a |the )?proprietary license
proprietary | commercial license | (?:under )?(?:a |the )?commercial license
proprietary | may not be | may not be (?:reproduced|copied|distributed)(?: \S+){0,9} without(?: the)?(?: prior| express| written){1,3} permission
non-commercial | commercial use only | for(?: personal)?(?: and)? non ?commercial use only
non-commercial | research purposes only | for(?: academic)? research purposes only
no-ai-training | may not be used | may not be used (?:to train|for training)(?: \S+){0,4} (?:models?|intelligence|systems?)
copyright | copyright | copyright(?: c| ©)?+ (?:19|20)\d\d(?: (?:19|20)\d\d)*+(?: by)?(?: \S+){0,3}
copyright | © | © (?:19|20)\d\d(?: (?:19|20)\d\d)*+(?: by)?(?: \S+){0,3}
copyright | copyright | (?:is |are )?protected by copyright(?: law)?
license-notice | license | see(?: the)? (?:accompanying )?license(?: file| txt| md)?(?: \S+){0,2} for(?: more)? details
license-notice | license | licensed under(?: the)?(?: terms of)?
warranty | without warrant | (?:provided )?(?:as is )?without warrant(?:y|ies)(?: of any kind)?
warranty | merchantability | implied warranties of merchantability(?: and fitness for a particular purpose)?
warranty | fitness for a particular | fitness for a particular purpose
"""


def rules() -> list[tuple[str, str, str]]:
    """All rules as ``(label, keyword, pattern)``, first those of highest precedence."""
    found = []
    for short, name in CC_ELEMENTS.items():
        for version in CC_VERSIONS:
            label = f"cc-{short.replace(' ', '-')}-{version.replace(' ', '.')}"
            found.append((label, "cc by", f"cc {short} {version}"))
            found.append((label, "creative commons", f"creative commons {name} {version}"))
            found.append((label, "creativecommons", f"creativecommons org licenses {short} {version}"))
        found.append((f"cc-{short.replace(' ', '-')}", "creative commons", f"creative commons {name}(?: license)?"))
        if short != "by":
            found.append((f"cc-{short.replace(' ', '-')}", "cc by", f"cc {short}"))
    for line in SIGNATURES.strip().splitlines():
        label, keyword, pattern, *values = re.split(r" \| ", line)
        for value in values[0].split() if values else [""]:
            found.append((label.replace("{v}", value), keyword, pattern.replace("{v}", value.replace(".", " ")).strip()))
    return found
