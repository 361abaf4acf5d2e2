"""License signature rules that match names, identifiers, URLs and distinctive license text.

Each line has a label, the keywords that must all occur before the pattern is evaluated, and the regex pattern. Patterns
match normalized text: lowercase words separated by single spaces with no punctuation, so "Apache-2.0" becomes
`apache 2 0`. Labels follow SPDX identifiers where available.
"""

from typing import NamedTuple

HINT, FAMILY, VERSION, WORDING = 1, 2, 3, 4

_PATTERN_MACROS = {
    "<v>": "(?:version |ver |v ?)?",
    "<gpl>": "general public license",
    "<fsf>": "(?:as published by the free software foundation )?(?:either )?",
    "<cc>": "(?:creative commons|cc)",
    "<by>": "(?:attribution|by)",
    "<nc>": "(?:non ?commercial|nc)",
    "<sa>": "(?:share ?alike|sa)",
    "<nd>": "(?:no ?deriv(?:s|atives|ative works)|nd)",
}


class Rule(NamedTuple):
    """A regex `pattern` evaluated only if all `keywords` occur. When matches overlap, the higher `priority` wins."""

    label: str
    priority: int
    keywords: str
    pattern: str


def _parse_rules(priority: int, table: str) -> list[Rule]:
    for macro, pattern in _PATTERN_MACROS.items():
        table = table.replace(macro, pattern)
    rows = (
        [cell.strip() for cell in line.split(";")]
        for line in table.strip().splitlines()
    )
    return [
        Rule(label, priority, keywords, pattern) for label, keywords, pattern in rows
    ]


_LICENSE_TEXT_RULES = r"""
mit; hereby charge; permission is hereby granted free of charge to any person obtaining a copy of this software
mit; substantial portions; this permission notice shall be included in all copies or substantial portions
x11; consortium advertising; the name of the x consortium shall not be used in advertising
ncsa; deal restriction; to deal with the software without restriction
isc; hereby fee; distribute this software for any purpose with or without fee is hereby granted provided that
0bsd; hereby fee; distribute this software for any purpose with or without fee is hereby granted the software is
bsd; redistribution binary; redistribution and use in source and binary forms with or without modification
bsd; redistributions retain; redistributions of source code must retain the above copyright notice
bsd-3-clause; neither endorse; neither the names? of (?:\S+ ){1,14}may be used to endorse or promote products
bsd-3-clause-clear; patent express; no express or implied licenses to any party s patent rights are granted
bsd-4-clause; advertising mentioning; all advertising materials mentioning features or use of this software
apache-2.0; compliance file; apache license version 2 0 the license you may not use this file except in compliance
apache-2.0; asf contributor; licensed to the apache software foundation asf under one or more contributor license
apache-2.0; reproduction sections; use reproduction and distribution as defined by sections 1 through 9
apache-1.1; apache endorse; the names apache and apache software foundation must not be used to endorse
gpl-3.0; copyleft kinds; the gnu <gpl> is a free copyleft license for software and other kinds of works
gpl-2.0; june 1991; gnu <gpl> version 2 june 1991
gpl-1.0; february 1989; gnu <gpl> version 1 february 1989
lgpl-2.1; lesser specially; the lesser <gpl> applies to some specially designated software packages
lgpl-3.0; lesser incorporates; this version of the gnu lesser <gpl> incorporates the terms and conditions
agpl-3.0; cooperation server; to ensure cooperation with the community in the case of network server software
gfdl; invariant cover; with no invariant sections no front cover texts and no back cover texts
mpl-2.0; mpl obtain; if a copy of the mpl was not distributed with this file you can obtain one at
mpl-1.1; mozilla contents; the contents of this file are subject to the mozilla public license version 1 1
epl; eclipse accompanying; the accompanying program is provided under the terms of this eclipse public license
bsl-1.0; organization charge; granted free of charge to any person or organization obtaining a copy of the software
zlib; misrepresented origin; the origin of this software must not be misrepresented
zlib; altered plainly; altered source versions must be plainly marked as such
unlicense; unencumbered; this is free and unencumbered software released into the public domain
cc0-1.0; waived neighboring; has waived all copyright and related or neighboring rights
beerware; beer stuff; you think this stuff is worth it you can buy me a beer in return
json; evil good; the software shall be used for good not evil
postgresql; written fee; for any purpose without fee and without a written agreement is hereby granted
hpnd; supporting appear; that copyright notice and this permission notice appear in supporting documentation
openssl; openssl toolkit; includes software developed by the openssl project for use in the openssl toolkit
psf-2.0; psf agreement; this license agreement is between the python software foundation psf
php; php freely; this product includes php (?:software )?freely available from
ofl-1.1; font sold; neither the font software nor any of its individual components (?:\S+ ){0,6}may be sold by itself
artistic; semblance artistic; maintains some semblance of artistic control over the development of the package
ms-pl; governs accompanying; this license governs use of the accompanying software if you use the software you accept
fsfap; royalty medium; are permitted in any medium without royalty provided the copyright notice
blessing; blessing legal; in place of a legal notice here is a blessing
sleepycat; accompanied db; must be accompanied by information on how to obtain complete source code for the db
commons-clause; sell grant; the license does not grant to you the right to sell the software
elastic-2.0; hosted managed; you may not provide the software to third parties as a hosted or managed service
busl-1.1; production redistribute; create derivative works redistribute and make non production use of the licensed work
vim; vim unmodified; there are no restrictions on distributing unmodified copies of vim
unicode; unicode files; any person obtaining a copy of the unicode data files
proprietary; unauthorized prohibited; unauthorized copying of this \S+ (?:via any medium )?is strictly prohibited
proprietary; reproduced part; no part of this (?:publication|book|work|document|software) may be reproduced
"""

_VERSION_RULES = r"""
apache-2.0; apache; apache (?:software |public )?(?:license )?<v>2(?: 0)?
apache-2.0; apache licenses; apache org licenses license 2 0
apache-2.0; apache2; apache2(?: 0)? license
apache-2.0; asl; asl <v>2 0
apache-1.1; apache; apache (?:software )?license <v>1 1
apache-1.0; apache; apache (?:software )?license <v>1 0
agpl-3.0; affero; (?:gnu )?affero (?:<gpl>|gpl) <fsf><v>3(?: 0)?
agpl-3.0; agpl; agpl <v>3(?: 0)?
agpl-3.0; agplv3; agplv3
agpl-1.0; affero; affero <gpl> <v>1(?: 0)?
lgpl-3.0; lesser; (?:gnu )?lesser (?:<gpl>|gpl) <fsf><v>3(?: 0)?
lgpl-3.0; lgpl; lgpl <v>3(?: 0)?
lgpl-3.0; lgplv3; lgplv3
lgpl-2.1; lesser; (?:gnu )?lesser (?:<gpl>|gpl) <fsf><v>2(?: 1)?
lgpl-2.1; lgpl; lgpl <v>2 1
lgpl-2.1; lgplv2; lgplv2 1
lgpl-2.0; library general; (?:gnu )?library <gpl> <fsf><v>2(?: 0)?
lgpl-2.0; lgpl; lgpl <v>2(?: 0)?
gpl-3.0; general license; (?:gnu )?<gpl> (?:gpl )?<fsf><v>3(?: 0)?
gpl-3.0; general version; version 3 of the gnu <gpl>
gpl-3.0; gpl; gpl <v>3(?: 0)?
gpl-3.0; gplv3; gplv3
gpl-3.0; gpl3; gpl3
gpl-2.0; general license; (?:gnu )?<gpl> (?:gpl )?<fsf><v>2(?: 0)?
gpl-2.0; general version; version 2 of the gnu <gpl>
gpl-2.0; gpl; gpl <v>2(?: 0)?
gpl-2.0; gplv2; gplv2
gpl-2.0; gpl2; gpl2
gpl-1.0; general license; (?:gnu )?<gpl> <fsf><v>1(?: 0)?
gfdl-1.3; documentation license; (?:gnu )?free documentation license <v>1 3
gfdl-1.2; documentation license; (?:gnu )?free documentation license <v>1 2
gfdl-1.1; documentation license; (?:gnu )?free documentation license <v>1 1
gfdl-1.3; gfdl; gfdl <v>1 3
classpath-exception; classpath; classpath exception
gcc-exception; gcc exception; gcc (?:runtime library )?exception
llvm-exception; llvm; with llvm exceptions?
mpl-2.0; mozilla; mozilla public license <v>2(?: 0)?
mpl-2.0; mpl; mpl <v>2(?: 0)?
mpl-1.1; mozilla; mozilla public license <v>1 1
mpl-1.1; mpl; mpl <v>1 1
mpl-1.0; mozilla; mozilla public license <v>1 0
npl-1.1; netscape; netscape public license <v>1 1
epl-2.0; eclipse; eclipse public license <v>2(?: 0)?
epl-2.0; epl; epl <v>2 ?0
epl-1.0; eclipse; eclipse public license <v>1(?: 0)?
epl-1.0; epl; epl <v>1 ?0
cpl-1.0; common license; common public license <v>1(?: 0)?
cddl-1.1; development distribution; common development and distribution license (?:cddl )?<v>1 1
cddl-1.0; development distribution; common development and distribution license (?:cddl )?<v>1 0
cddl-1.1; cddl; cddl <v>1 1
cddl-1.0; cddl; cddl <v>1 0
eupl-1.2; eupl; eupl <v>1 2
eupl-1.1; eupl; eupl <v>1 1
eupl-1.2; european license; european union public license <v>1 2
cecill-2.1; cecill; cecill (?:license )?<v>2 1
cecill-b; cecill; cecill b
cecill-c; cecill; cecill c
mit; spdx mit; spdx license identifier mit(?! 0)
mit; opensource mit; opensource org licenses? mit
mit-0; mit attribution; mit no attribution
mit-0; mit 0 license; (?:license|identifier) mit 0|mit 0 license
0bsd; 0bsd; 0bsd
0bsd; bsd zero; bsd zero clause|zero clause bsd
bsd-2-clause; bsd clause; bsd (?:2|two) clause|(?:2|two) clause bsd
bsd-2-clause; bsd simplified; simplified bsd
bsd-2-clause; freebsd license; freebsd license
bsd-2-clause-patent; bsd patent; bsd (?:2 clause )?(?:plus )?patent
bsd-3-clause; bsd clause; bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause; bsd license; (?:new|modified|revised) bsd license
bsd-3-clause; eclipse distribution; eclipse distribution license
bsd-3-clause-clear; bsd clear; bsd 3 clause clear|clear bsd license
bsd-4-clause; bsd clause; bsd (?:4|four) clause|(?:4|four) clause bsd
bsd-4-clause; bsd original; original bsd license
isc; spdx isc; spdx license identifier isc
zlib; spdx zlib; spdx license identifier zlib
unlicense; unlicense; unlicense org|identifier unlicense
bsl-1.0; boost license; boost software license(?: <v>1 0)?
bsl-1.0; boost org; boost org license 1 0
bsl-1.0; bsl; bsl 1 0
artistic-2.0; artistic; artistic (?:license )?<v>2 0
artistic-1.0; artistic; artistic (?:license )?<v>1 0
afl-3.0; academic; academic free license (?:afl )?<v>3(?: 0)?
afl-2.1; academic; academic free license (?:afl )?<v>2 1
afl-3.0; afl; afl 3 0
osl-3.0; open license; open software license (?:osl )?<v>3(?: 0)?
osl-3.0; osl; osl 3 0
ecl-2.0; educational; educational community license <v>2(?: 0)?
upl-1.0; universal permissive; universal permissive license
ofl-1.1; font license; (?:sil )?open font license <v>1 1
ofl-1.1; ofl; ofl <v>1 1
lppl-1.3; latex license; latex project public license (?:either )?<v>1 3c?
psf-2.0; python license; python software foundation license(?: <v>2)?
psf-2.0; psf; psf (?:2 0|license)
php-3.01; php license; php license <v>3 01|version 3 01 of the php license
zpl-2.1; zope; zope public license (?:zpl )?<v>2 1
apsl-2.0; apple source; apple public source license <v>2(?: 0)?
mulanpsl-2.0; mulan; mulan (?:psl|permissive software license) <v>2
blueoak-1.0.0; oak license; blue oak model license
sspl-1.0; server license; server side public license
sspl-1.0; sspl; sspl <v>1(?: 0)?
busl-1.1; business license; business source license
busl-1.1; busl; busl 1 1
elastic-2.0; elastic license; elastic license <v>2(?: 0)?
polyform-noncommercial; polyform; polyform <nc>
polyform-small-business; polyform; polyform small business
polyform-shield; polyform; polyform shield
cc0-1.0; cc0; cc0(?: 1 0)?
cc0-1.0; creative zero; creative commons zero
cc0-1.0; creativecommons; creativecommons org publicdomain zero
cc-pdm; creativecommons; creativecommons org publicdomain mark
cc-pdm; domain mark; public domain mark
cc-by-nc-nd; cc; <cc> <by> <nc> <nd>
cc-by-nc-sa; cc; <cc> <by> <nc> <sa>
cc-by-nc; cc; <cc> <by> <nc>
cc-by-nd; cc; <cc> <by> <nd>
cc-by-sa; cc; <cc> <by> <sa>
cc-by; cc; cc by (?:[1-4] [05]|license)
cc-by-nc-nd; creative commons; <cc> (?:license )?<by> <nc> <nd>
cc-by-nc-sa; creative commons; <cc> (?:license )?<by> <nc> <sa>
cc-by-nc; creative commons; <cc> (?:license )?<by> <nc>
cc-by-nd; creative commons; <cc> (?:license )?<by> <nd>
cc-by-sa; creative commons; <cc> (?:license )?<by> <sa>
cc-by; creative commons; <cc> (?:license )?attribution
cc-by-nc-nd; creativecommons; creativecommons org licenses by nc nd
cc-by-nc-sa; creativecommons; creativecommons org licenses by nc sa
cc-by-nc; creativecommons; creativecommons org licenses by nc
cc-by-nd; creativecommons; creativecommons org licenses by nd
cc-by-sa; creativecommons; creativecommons org licenses by sa
cc-by; creativecommons; creativecommons org licenses by
cc-by-sa; namensnennung; namensnennung weitergabe unter gleichen bedingungen
cc-by-nc; namensnennung; namensnennung nicht ?kommerziell
cc-by-nc; utilisation commerciale; attribution pas d utilisation commerciale
cc-by-sa; partage attribution; attribution partage dans les mêmes conditions
cc-by-nc; atribución; atribución no ?comercial
cc-by-sa; atribución; atribución compartir ?igual
odbl-1.0; database license; (?:open data commons )?open database license
odbl-1.0; odbl; odbl
odc-by-1.0; commons data; open data commons attribution license
odc-by-1.0; odc; odc by
pddl-1.0; dedication license; public domain dedication and license
cdla-permissive; permissive; (?:cdla|community data license agreement) permissive
cdla-sharing; sharing; (?:cdla|community data license agreement) sharing
ogl-uk-3.0; government license; open government license <v>3(?: 0)?
ogl-canada-2.0; government canada; open government license canada
etalab-2.0; ouverte; license ouverte(?: <v>2 0)?
dl-de-by-2.0; datenlizenz; datenlizenz deutschland namensnennung
openrail-m; openrail; (?:creativeml |bigscience )?openrail m
"""

_FAMILY_RULES = r"""
mit; mit license; mit (?:style |x11 )?license|license mit
mit; mit licensed; licensed under (?:the )?mit|mit licensed
mit; expat license; expat license
mit; mit lizenz; (?:der|die) mit lizenz
mit; mit licensia; licensia mit
x11; x11 license; x11 license
apache; apache license; apache (?:software )?license
agpl; affero; (?:gnu )?affero (?:<gpl>|gpl)
agpl; agpl; agpl
lgpl; lesser; (?:gnu )?lesser (?:<gpl>|gpl)
lgpl; library general; (?:gnu )?library <gpl>
lgpl; lgpl; lgpl
gpl; general license; (?:gnu )?<gpl>
gpl; gnu license; gnu public license
gpl; gpl; gnu gpl|under (?:the )?gpl|gpl licensed?|license gpl
gpl; publique générale; license publique générale
gpl; pública general; licensia pública general
gfdl; documentation license; (?:gnu )?free documentation license
gfdl; gfdl; gfdl
bsd; bsd; bsd (?:style |like )?licensed?|license bsd
isc; isc license; isc license|license isc
mpl; mozilla license; mozilla public license
epl; eclipse license; eclipse public license
cddl; development distribution; common development and distribution license
eupl; european license; european union public license
cecill; cecill; cecill
zlib; zlib license; zlib (?:libpng )?license
libpng; libpng license; libpng license
unlicense; unlicense; (?:the|license) unlicense
wtfpl; wtfpl; wtfpl
beerware; license; beer ?ware license
artistic; artistic license; (?:perl )?artistic license
artistic; perl itself; under the same terms as perl itself
ruby; ruby license; ruby (?:s )?license
php; php license; php license
openssl; openssl license; openssl license
postgresql; postgresql license; postgresql license
curl; curl license; curl license
icu; icu license; icu license
unicode; unicode license; unicode (?:inc )?license
w3c; w3c license; w3c (?:software|document) (?:and document )?(?:notice and )?license
ncsa; ncsa license; ncsa (?:open source )?license
ms-pl; microsoft license; microsoft public license
ms-rl; microsoft reciprocal; microsoft reciprocal license
ipl-1.0; ibm license; ibm public license
spl-1.0; sun license; sun public license
qpl-1.0; q license; q public license
rpl; reciprocal license; reciprocal public license
cpal-1.0; attribution license; common public attribution license
nasa-1.3; nasa agreement; nasa open source agreement
afl; academic license; academic free license
osl; open license; open software license
ofl; font license; (?:sil )?open font license
lppl; latex license; latex project public license
oldap; openldap license; openldap public license
opl; publication license; open publication license
ogl; government license; open government license
fal; art license; free art license|license art libre
hippocratic; hippocratic license; hippocratic license
commons-clause; commons clause; commons clause
rail; responsible license; responsible ai license
cc; creative commons; creative commons (?:public )?licensed?|licensed under (?:a |the )?creative commons
"""

_HINT_RULES = r"""
all-rights-reserved; rights reserved; all rights reserved
all-rights-reserved; rechte vorbehalten; alle rechte vorbehalten
all-rights-reserved; droits réservés; tous droits réservés
all-rights-reserved; derechos reservados; todos los derechos reservados
all-rights-reserved; direitos reservados; todos os direitos reservados
all-rights-reserved; diritti riservati; tutti i diritti (?:sono )?riservati
all-rights-reserved; rechten voorbehouden; alle rechten voorbehouden
proprietary; proprietary confidential; proprietary and confidential|confidential and proprietary
proprietary; user agreement; end user license agreement
proprietary; written permission; (?:reproduced|copied|distributed) without (?:\S+ ){0,3}written permission
proprietary; redistribute; (?:do|may) not redistribute
non-commercial; only; for (?:personal )?non ?commercial (?:use|purposes) only
non-commercial; commercial; not for commercial use|commercial use is (?:strictly )?(?:prohibited|not permitted)
research-only; only; for (?:academic|research|educational) (?:use|purposes) only
no-ai-training; train; (?:may|must) not be used to train (?:\S+ ){0,3}(?:models?|systems|ai)
no-ai-training; mining reserved; text and data mining (?:\S+ ){0,6}reserved
public-domain; public domain; (?:released|placed|dedicated|put) (?:in|into|to) the public domain
public-domain; public domain; this (?:work|file|code|software|text|image) is in the public domain
public-domain; gemeinfrei; gemeinfrei
public-domain; known copyright; no known copyright restrictions
dual-license; dual; dual licensed?
"""

RULES = (
    *_parse_rules(WORDING, _LICENSE_TEXT_RULES),
    *_parse_rules(VERSION, _VERSION_RULES),
    *_parse_rules(FAMILY, _FAMILY_RULES),
    *_parse_rules(HINT, _HINT_RULES),
)
