"""Signature rules of common licences, most specific first within a family.

Each line is: label | priority | keyword | pattern.  A pattern runs over a
text's words in lower case with one space between them.  Priority 1 is a grant
or a full title, 2 a name with its version, 3 a short form or general mention.
The keyword is text that every match contains.
"""

RULES = r"""
mit | 1 | mit license | (?:licensed|released|distributed|available|provided) under (?:the )?(?:terms of )?(?:the )?mit license
mit | 1 | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy
mit | 2 | mit license | (?:the )?mit license
mit | 2 | license mit | spdx license identifier mit
mit | 3 | license mit | license mit
mit-0 | 1 | mit no attribution license | mit no attribution license
x11 | 2 | x11 license | (?:the )?x11 license
apache-1 | 2 | apache license version 1 | apache license version 1 0
apache-1.1 | 2 | apache | apache (?:software )?license version 1 1
apache-2 | 1 | apache license | (?:licensed|released|distributed) under (?:the )?(?:terms of )?(?:the )?apache license version 2(?: 0)?
apache-2 | 2 | apache license | apache license (?:version |v )?2(?: 0)?
apache-2 | 2 | apache 2 | apache 2(?: 0)? license
apache-2 | 2 | license apache 2 0 | license(?: identifier)? apache 2 0
apache-2 | 3 | apache license | (?:the )?apache license
gpl-1 | 2 | general public license | (?<!lesser )(?<!affero )(?:gnu )?general public license (?:version |v )?1(?: 0)?
gpl-2 | 1 | general public license | under the (?:terms of the )?gnu general public license(?: gpl)? (?:version |v )2
gpl-2 | 2 | general public license | (?<!lesser )(?<!library )(?<!affero )(?:gnu )?general public license (?:version |v )?2(?: 0)?
gpl-2 | 2 | gplv2 | (?:gnu )?gplv2
gpl-2 | 2 | gpl 2 0 | (?<!l)gpl 2 0(?: only| or later)?
gpl-3 | 1 | general public license | under the (?:terms of the )?gnu general public license(?: gpl)? (?:version |v )3
gpl-3 | 2 | general public license | (?<!lesser )(?<!affero )(?:gnu )?general public license (?:version |v )?3(?: 0)?
gpl-3 | 2 | gplv3 | (?:gnu )?gplv3
gpl-3 | 2 | gpl 3 0 | gpl 3 0(?: only| or later)?
gpl | 1 | general public license | redistribute it and or modify it under the terms of the gnu general public license
gpl | 3 | general public license | (?:gnu )?general public license
gpl | 3 | gnu gpl | gnu gpl
lgpl-2 | 2 | library general public license | (?:gnu )?library general public license (?:version |v )?2(?: 0)?
lgpl-2.1 | 2 | lesser general public license | (?:gnu )?lesser general public license (?:version |v )?2 1
lgpl-2.1 | 2 | lgpl | lgpl ?v? ?2 1
lgpl-3 | 2 | lesser general public license | (?:gnu )?lesser general public license (?:version |v )?3(?: 0)?
lgpl-3 | 2 | lgplv3 | lgplv3
lgpl-3 | 2 | lgpl 3 0 | lgpl 3 0
lgpl | 3 | lesser general public license | (?:gnu )?lesser general public license
lgpl | 3 | gnu lgpl | gnu lgpl
agpl-3 | 1 | affero general public license | under the (?:terms of the )?gnu affero general public license(?: version 3)?
agpl-3 | 2 | affero general public license | (?:gnu )?affero general public license (?:version |v )?3(?: 0)?
agpl-3 | 2 | agplv3 | agplv3
agpl-3 | 2 | agpl 3 0 | agpl 3 0
agpl-1 | 2 | affero general public license | (?:gnu )?affero general public license (?:version |v )?1(?: 0)?
agpl | 3 | affero general public license | (?:gnu )?affero general public license
gfdl-1.1 | 2 | free documentation license | (?:gnu )?free documentation license version 1 1
gfdl-1.2 | 2 | free documentation license | (?:gnu )?free documentation license version 1 2
gfdl-1.3 | 2 | free documentation license | (?:gnu )?free documentation license version 1 3
gfdl | 3 | free documentation license | (?:gnu )?free documentation license
bsd-2 | 1 | simplified bsd license | simplified bsd license
bsd-2 | 2 | 2 clause bsd | 2 clause bsd(?: license)?
bsd-2 | 2 | bsd 2 clause | bsd 2 clause(?: license)?
bsd-2 | 2 | freebsd license | freebsd license
bsd-3 | 1 | new bsd license | new bsd license
bsd-3 | 1 | modified bsd license | modified bsd license
bsd-3 | 2 | 3 clause bsd | 3 clause bsd(?: license)?
bsd-3 | 2 | bsd 3 clause | bsd 3 clause(?: clear)?(?: license)?
bsd-3 | 1 | may be used to endorse or promote products | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4 | 2 | 4 clause bsd | 4 clause bsd(?: license)?
bsd-4 | 2 | bsd 4 clause | bsd 4 clause(?: license)?
bsd-4 | 1 | all advertising materials mentioning features | all advertising materials mentioning features or use of this software must display
0bsd | 2 | zero clause bsd | zero clause bsd(?: license)?
0bsd | 3 | license 0bsd | license(?: identifier)? 0bsd
bsd | 1 | redistribution and use in source and binary forms | redistribution and use in source and binary forms with or without modification are permitted
bsd | 3 | bsd license | (?:the )?bsd license
bsd | 3 | bsd style license | bsd style license
isc | 1 | permission to use copy modify and | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | 2 | isc license | (?:the )?isc license
mpl-1 | 2 | mozilla public license | mozilla public license (?:version |v )?1 0
mpl-1.1 | 2 | mozilla public license | mozilla public license (?:version |v )?1 1
mpl-2 | 1 | mozilla public license | subject to the terms of the mozilla public license v 2 0
mpl-2 | 2 | mozilla public license | mozilla public license (?:version |v )?2(?: 0)?
mpl-2 | 2 | license mpl 2 0 | license(?: identifier)? mpl 2 0
mpl | 3 | mozilla public license | mozilla public license
epl-1 | 2 | eclipse public license | eclipse public license (?:version |v )?1(?: 0)?
epl-2 | 2 | eclipse public license | eclipse public license (?:version |v )?2(?: 0)?
epl | 3 | eclipse public license | eclipse public license
edl-1 | 2 | eclipse distribution license | eclipse distribution license(?: version| v)?(?: 1 0)?
cddl-1 | 2 | common development and distribution license | common development and distribution license(?: cddl)? (?:version |v )?1 0
cddl-1.1 | 2 | common development and distribution license | common development and distribution license(?: cddl)? (?:version |v )?1 1
cddl | 3 | common development and distribution license | common development and distribution license
cpl-1 | 2 | common public license | common public license(?: version| v)?(?: 1 0)?
cpal-1 | 2 | common public attribution license | common public attribution license(?: version 1 0)?
ipl-1 | 2 | ibm public license | ibm public license(?: version 1 0)?
eupl-1.1 | 2 | european union public licen | european union public licen[cs]e(?: eupl)? (?:version |v )?1 1
eupl-1.2 | 2 | european union public licen | european union public licen[cs]e(?: eupl)? (?:version |v )?1 2
eupl | 3 | european union public licen | european union public licen[cs]e
cecill-2 | 2 | cecill license | cecill license version 2(?: [01])?
cecill | 3 | cecill license | cecill license
artistic-1 | 2 | artistic license | artistic license (?:version |v )?1(?: 0)?
artistic-2 | 2 | artistic license | artistic license (?:version |v )?2(?: 0)?
artistic | 3 | artistic license | (?:the )?artistic license
perl | 1 | license | same terms as perl itself[a-z0-9 ]{0,40} license
bsl-1 | 1 | boost software license | distributed under the boost software license version 1 0
bsl-1 | 2 | boost software license | boost software license(?: version| v)?(?: 1 0)?
busl-1.1 | 2 | business source license | business source license(?: version| v)?(?: 1 1)?
sspl-1 | 2 | server side public license | server side public license(?: version| v)?(?: 1)?
elastic-2 | 2 | elastic license | elastic license(?: version| v)?(?: 2(?: 0)?)?
zlib | 2 | zlib license | (?:the )?zlib license
zlib | 2 | zlib libpng license | zlib libpng license
libpng | 2 | libpng license | (?<!zlib )libpng license
openssl | 2 | openssl license | openssl license
python-2 | 2 | python software foundation license | python software foundation license(?: version 2)?
python-2 | 2 | psf license | psf license(?: agreement)?
php-3 | 2 | php license | php license(?: version| v)?(?: 3(?: 0[01])?)?
ruby | 2 | ruby license | ruby license
unlicense | 1 | released into the public domain | this is free and unencumbered software released into the public domain
unlicense | 2 | unlicense | (?:the )?unlicense
wtfpl | 2 | wtfpl license | wtfpl license
wtfpl | 2 | license wtfpl | license(?: identifier)? wtfpl
wtfpl | 1 | what the fuck you want to public license | do what the fuck you want to public license
ofl-1.1 | 1 | open font license | sil open font license(?: version| v)?(?: 1 1)?
ofl | 3 | open font license | open font license
ubuntu-font | 2 | ubuntu font licen | ubuntu font licen[cs]e
afl-3 | 2 | academic free license | academic free license (?:version |v )?3(?: 0)?
afl | 3 | academic free license | academic free license
osl-3 | 2 | open software license | open software license (?:version |v )?3(?: 0)?
osl | 3 | open software license | open software license
ecl-2 | 2 | educational community license | educational community license(?: version| v)?(?: 2 0)?
ncsa | 2 | ncsa open source license | (?:university of illinois )?ncsa open source license
postgresql | 2 | postgresql license | postgresql license
vim | 2 | vim license | vim license
w3c | 2 | w3c software | w3c software (?:notice and )?license
icu | 2 | icu license | icu license
unicode | 2 | unicode license | unicode license(?: agreement)?
curl | 2 | curl license | curl license
ijg | 2 | independent jpeg group license | independent jpeg group license
ftl | 2 | freetype project license | freetype project license
ms-pl | 2 | microsoft public license | microsoft public license
ms-rl | 2 | microsoft reciprocal license | microsoft reciprocal license
apsl-2 | 2 | apple public source license | apple public source license(?: version| v)?(?: 2 0)?
qpl-1 | 2 | q public license | q public license(?: version 1 0)?
sleepycat | 2 | sleepycat license | sleepycat license
mulan-2 | 2 | mulan permissive software license | mulan permissive software license(?: v2| version 2)?
blueoak-1 | 2 | blue oak model license | blue oak model license(?: 1 0 0)?
hippocratic | 2 | hippocratic license | hippocratic license(?: version)?(?: [23] [01])?
polyform-nc | 2 | polyform noncommercial license | polyform noncommercial license(?: 1 0 0)?
polyform | 3 | polyform | polyform [a-z]{1,30}(?: [a-z]{1,30})? license
commons-clause | 1 | commons clause license | commons clause license condition
llama-2 | 2 | llama 2 community license | llama 2 community license(?: agreement)?
llama-3 | 2 | llama 3 | llama 3(?: [123])? community license(?: agreement)?
openrail | 2 | rail license | (?:creativeml |bigscience )?(?:open )?rail license
openrail | 2 | openrail | (?:creativeml |bigscience )?openrail(?: m| plus plus m)?(?: license)?
odbl-1 | 2 | open database license | open database license(?: odbl)?(?: version| v)?(?: 1 0)?
odc-by-1 | 2 | open data commons attribution license | open data commons attribution license(?: v1 0)?
pddl-1 | 2 | public domain dedication and license | public domain dedication and license
cdla-p | 2 | community data license agreement permissive | community data license agreement permissive(?: version)?(?: [12] 0)?
cdla-s | 2 | community data license agreement sharing | community data license agreement sharing(?: version 1 0)?
ogl-uk | 2 | open government licen | open government licen[cs]e(?: v?[123](?: 0)?)?
cc0 | 1 | creative commons | creative commons (?:cc0|zero)(?: 1 0)?(?: universal)?(?: public domain dedication)?
cc0 | 2 | cc0 | cc0(?: 1 0)?(?: universal)?(?: license)?
cc-by-nc-nd | 1 | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?
cc-by-nc-nd | 2 | cc by nc nd | cc by nc nd(?: [1-4] [05])?
cc-by-nc-sa | 1 | creative commons | creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?
cc-by-nc-sa | 2 | cc by nc sa | cc by nc sa(?: [1-4] [05])?
cc-by-nc | 1 | creative commons | creative commons attribution non ?commercial(?: [1-4] [05])?
cc-by-nc | 2 | cc by nc | (?:licensed under )?cc by nc(?! nd| sa)(?: [1-4] [05])?
cc-by-nd | 1 | creative commons | creative commons attribution no ?deriv(?:ative)?s(?: works)?(?: [1-4] [05])?
cc-by-nd | 2 | cc by nd | cc by nd(?: [1-4] [05])?
cc-by-sa | 1 | creative commons | creative commons attribution share ?alike(?: [1-4] [05])?
cc-by-sa | 2 | cc by sa | cc by sa(?: [1-4] [05])?
cc-by | 1 | creative commons | creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?(?: license)?
cc-by | 2 | cc by | cc by(?! n[cd]| sa)(?: [1-4] [05])
cc | 3 | creative commons | creative commons(?: license)?
cc-by | 1 | creativecommons org licenses by | creativecommons org licenses by [1-4] [05]
cc-by-sa | 1 | creativecommons org licenses by sa | creativecommons org licenses by sa [1-4] [05]
cc-by-nc | 1 | creativecommons org licenses by nc | creativecommons org licenses by nc [1-4] [05]
cc-by-nd | 1 | creativecommons org licenses by nd | creativecommons org licenses by nd [1-4] [05]
cc-by-nc-sa | 1 | creativecommons org licenses by nc sa | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-nd | 1 | creativecommons org licenses by nc nd | creativecommons org licenses by nc nd [1-4] [05]
cc0 | 1 | creativecommons org publicdomain zero | creativecommons org publicdomain zero 1 0
public-domain | 1 | public domain | (?:dedicated to|placed in|released into|released to) the public domain
public-domain | 2 | public domain | (?:is|are) in the public domain
public-domain | 3 | public domain | public domain (?:work|mark|notice)
jsr-ccla | 2 | oracle binary code license | oracle binary code license(?: agreement)?
proprietary | 1 | all rights reserved | copyright [a-z0-9 ]{0,60}all rights reserved
proprietary | 2 | all rights reserved | all rights reserved
proprietary | 1 | proprietary license | proprietary license(?: agreement)?
proprietary | 1 | end user license agreement | end user license agreement
proprietary | 2 | commercial license | (?:under|requires|purchase) a commercial license
proprietary | 1 | unauthorized copying | unauthorized copying of this file via any medium is strictly prohibited[a-z0-9 ]{0,40}
non-commercial | 1 | licensed for non commercial use | licensed for non commercial use(?: only)?
non-commercial | 2 | non commercial purposes | for non commercial purposes(?: only)?
research-only | 2 | research purposes only | (?:licensed )?for research purposes only
copyleft | 3 | copyleft license | copyleft license
other-open | 3 | open source license | open source license
other-free | 3 | free software license | free software license
mit-style | 2 | mit style license | mit style license
mit-or-apache | 1 | mit or apache 2 0 | (?:license|licensed under) [a-z ]{0,12}mit or apache 2 0
dual | 3 | dual licensed | dual licensed
bitstream-vera | 2 | bitstream vera license | bitstream vera license
intel | 2 | intel open source license | intel open source license
jpnic | 2 | jpnic public license | jpnic public license
latex-1.3 | 2 | latex project public license | latex project public license(?: version| v)?(?: 1 3[abc]?)?
lpl-1.02 | 2 | lucent public license | lucent public license(?: version 1 02)?
motosoto | 2 | motosoto open source license | motosoto open source license
netscape | 2 | netscape public license | netscape public license(?: version 1 [01])?
nokia | 2 | nokia open source license | nokia open source license
oclc-2 | 2 | oclc research public license | oclc research public license(?: 2 0)?
oset-2.1 | 2 | oset public license | oset (?:foundation )?public license(?: version 2 1)?
rpl-1.5 | 2 | reciprocal public license | reciprocal public license(?: version)?(?: 1 [15])?
ricoh | 2 | ricoh source code public license | ricoh source code public license
simpl-2 | 2 | simple public license | simple public license(?: 2 0)?
sissl | 2 | sun industry standards source license | sun industry standards source license
sun-pl | 2 | sun public license | sun public license(?: version 1 0)?
sybase-1 | 2 | sybase open watcom public license | sybase open watcom public license(?: 1 0)?
upl-1 | 2 | universal permissive license | universal permissive license(?: version| v)?(?: 1 0)?
watcom-1 | 2 | open watcom public license | (?<!sybase )open watcom public license
wxwindows | 2 | wxwindows library licen | wxwindows library licen[cs]e
zope-2 | 2 | zope public license | zope public license(?: version| v)?(?: 2 [01])?
"""


def parse_rules(text: str = RULES) -> list:
    """[(label, priority, keyword, pattern)] in the order of the table."""
    rows = [[part.strip() for part in line.split(" | ")] for line in text.strip().splitlines()]
    return [(label, int(priority), keyword, pattern) for label, priority, keyword, pattern in rows]
