"""License detection rules, grouped into tiers from strongest to weakest evidence.

Each line is ``label: pattern``. Patterns match whole words in text normalized to lowercase words
separated by single spaces, so ``GPL-2.0`` becomes ``gpl 2 0``. ``@2.0`` expands to the common
spellings of that version, and ``license`` also matches ``licence``. Literal words outside any
group are the rule's keywords; each rule needs at least one. Labels follow the SPDX license list.
"""

# Phrases that match only this exact spelling and are always reported, regardless of overlaps.
BASE_RULES = """
mit: mit license
apache: apache license
gpl: general public license
"""

# Statements that a license does not apply. They suppress overlapping matches and are not reported.
NEGATION_RULES = """
none: not (licensed|released|distributed|available) under( [^ ]+){1,4}
none: no longer (licensed|released|distributed|available) under( [^ ]+){1,4}
none: not (in|part of) the public domain
none: not (free|open source) software
none: incompatible with (the )?(gnu )?[al]?gpl(v[23])?
"""

# Machine-readable SPDX tags.
SPDX_TAG_RULES = """
0bsd: spdx license identifier 0bsd
agpl-3.0: spdx license identifier agpl 3 0( only)?
agpl-3.0-or-later: spdx license identifier agpl 3 0 or later
apache-2.0: spdx license identifier apache 2 0
bsd-2-clause: spdx license identifier bsd 2 clause
bsd-3-clause: spdx license identifier bsd 3 clause
bsl-1.0: spdx license identifier bsl 1 0
cc0-1.0: spdx license identifier cc0 1 0
epl-2.0: spdx license identifier epl 2 0
gpl-2.0: spdx license identifier gpl 2 0( only)?
gpl-2.0-or-later: spdx license identifier gpl 2 0 or later
gpl-3.0: spdx license identifier gpl 3 0( only)?
gpl-3.0-or-later: spdx license identifier gpl 3 0 or later
isc: spdx license identifier isc
lgpl-2.1: spdx license identifier lgpl 2 1( only)?
lgpl-2.1-or-later: spdx license identifier lgpl 2 1 or later
lgpl-3.0: spdx license identifier lgpl 3 0( only)?
lgpl-3.0-or-later: spdx license identifier lgpl 3 0 or later
mit: spdx license identifier mit
mit-0: spdx license identifier mit 0
mpl-2.0: spdx license identifier mpl 2 0
unlicense: spdx license identifier unlicense
zlib: spdx license identifier zlib
"""

# Phrases from the text of a specific license or license family.
LICENSE_TEXT_RULES = """
mit: permission is hereby granted free of charge to any person obtaining a copy of this software
mit: this permission notice shall be included in all copies or substantial portions
x11: the name of the x consortium shall not be used in advertising
isc: permission to use copy modify and (or )?distribute this software for any purpose with or
hpnd: this permission notice appear in supporting documentation
bsd: redistribution and use in source and binary forms with or without modification
bsd: redistributions of source code must retain the above copyright notice
bsd-3-clause: may be used to endorse or promote products derived from this software
bsd-4-clause: all advertising materials mentioning features or use of this software must
bsd-3-clause-clear: no express or implied licenses to any party s patent rights are granted
apache-2.0: licensed to the apache software foundation asf under one or more contributor
apache-2.0: terms and conditions for use reproduction and distribution
apache-1.1: this product includes software developed by the apache software foundation
gpl-3.0: the gnu general public license is a free copyleft license
agpl-3.0: designed to ensure cooperation with the community in the case of network server
lgpl-2.1: the lesser general public license applies to some specially designated software
lgpl-3.0: incorporates the terms and conditions of version 3 of the gnu general public license
gfdl: with no invariant sections no front cover texts and no back cover texts
fsfap: with or without modification are permitted in any medium without royalty
mpl-2.0: this source code form is subject to the terms of the mozilla public license
mpl-2.0: if a copy of the mpl was not distributed with this file
epl: the accompanying program is provided under the terms of this eclipse public license
cddl: include this cddl header in each file
bsl-1.0: permission is hereby granted free of charge to any person or organization obtaining
zlib: the origin of this software must not be misrepresented
zlib: altered source versions must be plainly marked as such
unlicense: this is free and unencumbered software released into the public domain
cc0-1.0: waived all copyright and related or neighbou?ring rights
wtfpl: you just do what the [^ ]+ you want to
beerware: you think this stuff is worth it you can buy me a beer
json: the software shall be used for good not evil
blessing: may you do good and not evil
openssl: this product includes software developed by the openssl project
php: this product includes php software freely available
postgresql: for any purpose without fee and without a written agreement is hereby granted
ncsa: to deal with the software without restriction
psf-2.0: this license agreement is between the python software foundation
artistic: under the same terms as perl (5 )?itself
ruby: under the same (terms|license) as ruby
ofl: neither the font software nor any of its individual components
ms-pl: this license governs use of the accompanying software
elastic-2.0: you may not provide the software to third parties as a hosted or managed service
commons-clause: does not grant to you the right to sell the software
proprietary: no part of this (book|document|publication|work) may be (copied|reproduced)
proprietary: unauthori[sz]ed copying of this (file|software)( via any medium)? is strictly
"""

# URLs of published license texts.
URL_RULES = """
apache-2.0: apache org licenses license 2 0
mit: opensource org licenses? mit
isc: opensource org licenses? isc
bsd-2-clause: opensource org licenses? bsd 2 clause
bsd-3-clause: opensource org licenses? bsd 3 clause
gpl: gnu org (licenses|copyleft) gpl
gpl-2.0: gnu org licenses (old licenses )?gpl 2 0
gpl-3.0: gnu org licenses gpl 3 0
lgpl: gnu org (licenses lgpl|copyleft lesser)
agpl-3.0: gnu org licenses agpl( 3 0)?
gfdl: gnu org (licenses|copyleft) fdl
mpl-2.0: mozilla org mpl 2 0
epl-1.0: eclipse org legal epl v10
epl-2.0: eclipse org legal epl (2 0|v20)
bsl-1.0: boost org license 1 0
ofl: scripts sil org ofl
unlicense: unlicense org
lppl: latex project org lppl
odbl-1.0: opendatacommons org licenses odbl
odc-by-1.0: opendatacommons org licenses by
pddl-1.0: opendatacommons org licenses pddl
cc-by: creativecommons org licenses by
cc-by-sa: creativecommons org licenses by sa
cc-by-nd: creativecommons org licenses by nd
cc-by-nc: creativecommons org licenses by nc
cc-by-nc-sa: creativecommons org licenses by nc sa
cc-by-nc-nd: creativecommons org licenses by (nc nd|nd nc)
cc0-1.0: creativecommons org publicdomain zero
public-domain: creativecommons org publicdomain mark
"""

# License names that specify a version or variant.
VERSION_RULES = """
apache-1.0: apache (software )?license @1.0
apache-1.1: apache (software )?license @1.1
apache-2.0: apache (software |public )?license @2.0
apache-2.0: apache @2.0 licen[cs]ed?
apache-2.0: under (the )?apache @2.0
gpl-1.0: general public license @1.0
gpl-2.0: general public license @2.0
gpl-3.0: general public license @3.0
gpl-2.0: version 2 of the gnu general public license
gpl-3.0: version 3 of the gnu general public license
gpl-2.0-or-later: general public license @2.0 or (any )?later
gpl-3.0-or-later: general public license @3.0 or (any )?later
gpl-2.0-or-later: general public license as published by( [^ ]+){4,5} either version 2
gpl-3.0-or-later: general public license as published by( [^ ]+){4,5} either version 3
gpl-2.0: gpl @2.0
gpl-3.0: gpl @3.0
gpl-2.0: gplv2
gpl-3.0: gplv3
gpl-2.0-or-later: gplv2 or (any )?later
gpl-3.0-or-later: gplv3 or (any )?later
lgpl-2.0: (library|lesser) general public license @2.0
lgpl-2.1: lesser general public license @2.1
lgpl-3.0: lesser general public license @3.0
lgpl-2.0-or-later: library general public license as published by( [^ ]+){4,5} either version 2
lgpl-2.1-or-later: lesser general public license as published by( [^ ]+){4,5} either version 2
lgpl-3.0-or-later: lesser general public license as published by( [^ ]+){4,5} either version 3
lgpl-2.0: lgpl @2.0
lgpl-2.1: lgpl @2.1
lgpl-3.0: lgpl @3.0
lgpl-2.1: lgplv2 1
lgpl-3.0: lgplv3
agpl-1.0: affero general public license @1.0
agpl-3.0: affero general public license @3.0
agpl-3.0-or-later: affero general public license as published by( [^ ]+){4,5} either version 3
agpl-3.0: agpl @3.0
agpl-3.0: agplv3
gfdl-1.1: free documentation license @1.1
gfdl-1.2: free documentation license @1.2
gfdl-1.3: free documentation license @1.3
mpl-1.0: mozilla public license @1.0
mpl-1.1: mozilla public license @1.1
mpl-2.0: mozilla public license @2.0
mpl-1.1: mpl @1.1
mpl-2.0: mpl @2.0
epl-1.0: eclipse public license @1.0
epl-2.0: eclipse public license @2.0
eupl-1.1: eupl @1.1
eupl-1.2: eupl @1.2
cddl-1.0: cddl @1.0
cddl-1.1: cddl @1.1
artistic-1.0: artistic license @1.0
artistic-2.0: artistic license @2.0
afl-2.1: academic free license @2.1
afl-3.0: academic free license @3.0
osl-2.1: open software license @2.1
osl-3.0: open software license @3.0
ecl-2.0: educational community license @2.0
apsl-2.0: apple public source license @2.0
zpl-2.1: zope public license @2.1
ofl-1.1: open font license @1.1
php-3.01: php license @3.01
ogl-uk-3.0: open government license @3.0
cecill-2.1: cecill @2.1
cecill-b: cecill b
cecill-c: cecill c
0bsd: (zero|0) clause bsd
0bsd: bsd zero clause
bsd-2-clause: bsd (2|two) clause
bsd-2-clause: (2 clause|two clause|simplified) bsd
bsd-3-clause: bsd (3|three) clause
bsd-3-clause: (3 clause|three clause|new|modified|revised) bsd
bsd-4-clause: bsd (4|four) clause
bsd-4-clause: (4 clause|four clause|original) bsd license
mit-0: mit no attribution
cc-by: cc by [1-4] [05]
cc-by: under (a |the )?cc by
cc-by-sa: (under (a |the )?)?cc by sa
cc-by-nd: (under (a |the )?)?cc by nd
cc-by-nc: (under (a |the )?)?cc by nc
cc-by-nc-sa: (under (a |the )?)?cc by nc sa
cc-by-nc-nd: (under (a |the )?)?cc by nc nd
cc-by: creative commons attribution
cc-by-sa: creative commons attribution (sharealike|share alike)
cc-by-nd: creative commons attribution (no ?deriv(s|atives?))
cc-by-nc: creative commons attribution (non ?commercial)
cc-by-nc-sa: creative commons attribution (non ?commercial) (sharealike|share alike)
cc-by-nc-nd: creative commons attribution (non ?commercial) (no ?deriv(s|atives?))
cc-by: creative commons (namensnennung|atribución|reconocimiento|paternité|attribuzione)
cc-by-sa: creative commons namensnennung weitergabe unter gleichen bedingungen
cc-by-nd: creative commons namensnennung keine bearbeitung(en)?
cc-by-nc: creative commons namensnennung nicht kommerziell
cc-by-sa: creative commons (attribution|paternité) partage dans les mêmes conditions
cc-by-nd: creative commons (attribution|paternité) pas de modification
cc-by-nc: creative commons (attribution|paternité) pas (d |d’)utilisation commerciale
cc-by-sa: creative commons (atribución|reconocimiento) (compartir ?igual)
cc-by-nd: creative commons (atribución|reconocimiento) (sin ?(obra ?)?derivadas?)
cc-by-nc: creative commons (atribución|reconocimiento) (no ?comercial)
cc0-1.0: cc0 (1 0|universal|license)
cc0-1.0: creative commons (zero|cc0)
classpath-exception-2.0: classpath exception
gcc-exception-3.1: gcc runtime library exception
llvm-exception: with llvm exceptions?
linux-syscall-note: with linux syscall note
"""

# Names of licenses and license families.
NAME_RULES = """
mit: mit licen[cs]ed?
mit: expat license
mit: mit lizenz(text|bedingungen)
mit: unter der mit lizenz
mit: (sous licence|bajo (la )?licencia) mit
x11: x11 license
isc: isc license
bsd: bsd (style )?licen[cs]ed?
apache: apache (software )?license
gpl: general public license
gpl: gnu (gpl|public license)
gpl: gpl licen[cs]ed?
gpl: under (the )?(terms of the )?gpl
gpl: license publique générale
gpl: licencia pública general
lgpl: (lesser|library) general public license
lgpl: lgpl
agpl: affero (general public license|gpl)
agpl: agpl
gfdl: free documentation license
gfdl: gfdl
mpl: mozilla public license
npl: netscape public license
epl: eclipse public license
bsd-3-clause: eclipse distribution license
cpl-1.0: common public license
cpal-1.0: common public attribution license
ipl-1.0: ibm public license
cddl: common development and distribution license
eupl: european union public license
cecill: cecill
artistic: (perl|under the) artistic license
afl: academic free license
osl: open software license
ecl: educational community license
apsl: apple public source license
ms-pl: microsoft public license
ms-rl: microsoft reciprocal license
rpl: reciprocal public license
qpl-1.0: q public license
spl-1.0: sun public license
upl-1.0: universal permissive license
bsl-1.0: boost software license
busl-1.1: business source license
sspl-1.0: server side public license
elastic: elastic license
fsl: functional source license
polyform: polyform (noncommercial|shield|strict|small business|free trial)
blueoak-1.0.0: blue oak model license
mulanpsl: mulan (psl|permissive software license)
hippocratic: hippocratic license
nasa-1.3: nasa open source agreement
ncsa: ncsa open source license
psf-2.0: python software foundation license
php: php license
ruby: ruby license
postgresql: postgresql license
openssl: openssl license
oldap: openldap public license
sleepycat: sleepycat license
zlib: zlib (libpng )?license
zpl: zope public license
ftl: freetype (project )?license
vim: vim license
w3c: w3c (software|document) (notice and )?license
unicode: unicode (inc )?license
lppl: latex project public license
ofl: open font license
ufl: ubuntu font license
unlicense: unlicense
wtfpl: wtfpl
beerware: (beer ?ware) license
odbl-1.0: open database license
odc-by-1.0: open data commons attribution
pddl-1.0: public domain dedication and license
cdla: community data license agreement
ogl: open government license
etalab: license ouverte
dl-de: datenlizenz deutschland
lal: free art license
lal: license art libre
opl: open publication license
openrail: openrail
creative-commons: creative commons
"""

# Usage notices that do not name a license.
NOTICE_RULES = """
all-rights-reserved: all rights reserved
all-rights-reserved: alle rechte vorbehalten
all-rights-reserved: tous droits réservés
all-rights-reserved: todos los derechos reservados
all-rights-reserved: todos os direitos reservados
all-rights-reserved: tutti i diritti riservati
all-rights-reserved: alle rechten voorbehouden
some-rights-reserved: some rights reserved
public-domain: (in|into|to) the public domain
public-domain: gemeinfrei
public-domain: dans le domaine public
public-domain: (de|en el) dominio público
proprietary: proprietary and confidential
proprietary: confidential and proprietary
proprietary: end user license agreement
proprietary: without (the )?(prior|express) written (permission|consent)
non-commercial: for (non ?commercial|personal) (use|purposes) only
non-commercial: not for commercial use
research-only: for (academic|research|educational) (use|purposes) only
no-redistribution: (may|must|do) not (be )?redistributed?
free-software: this (program|library|file) is free software
"""

# Rule tiers in descending priority, each with the confidence score assigned to its matches.
RULE_TIERS = (
    (NEGATION_RULES, 0.0),
    (SPDX_TAG_RULES, 1.0),
    (LICENSE_TEXT_RULES, 0.95),
    (URL_RULES, 0.9),
    (VERSION_RULES, 0.85),
    (NAME_RULES, 0.7),
    (NOTICE_RULES, 0.4),
)
BASE_CONFIDENCE = 0.5
