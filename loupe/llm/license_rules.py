"""Hand-written signatures of licences and rights notices.

One rule a line: label, keyword, pattern. Patterns match lower-case words parted by single
spaces, so ``Apache-2.0`` is written ``apache 2 0``. The keyword's words stand
together in every text that the pattern matches. Earlier rules have priority over later ones that find the same words.
"""

from __future__ import annotations

RULES_TEXT = r"""
cc-by | cc by | cc by
gpl | general public license | general public license
reserved | all rights reserved | all rights reserved
cc-by-nc-nd-4.0 | cc by | cc by nc nd 4 0
cc-by-nc-nd-3.0 | cc by | cc by nc nd 3 0
cc-by-nc-nd | cc by | cc by nc nd
cc-by-nc-sa-4.0 | cc by | cc by nc sa 4 0
cc-by-nc-sa-3.0 | cc by | cc by nc sa 3 0
cc-by-nc-sa | cc by | cc by nc sa
cc-by-nc-4.0 | cc by | cc by nc 4 0
cc-by-nc-3.0 | cc by | cc by nc 3 0
cc-by-nc | cc by | cc by nc
cc-by-nd-4.0 | cc by | cc by nd 4 0
cc-by-nd | cc by | cc by nd
cc-by-sa-4.0 | cc by | cc by sa 4 0
cc-by-sa-3.0 | cc by | cc by sa 3 0
cc-by-sa | cc by | cc by sa
cc-by-4.0 | cc by | cc by 4 0
cc-by-3.0 | cc by | cc by 3 0
cc-by-2.0 | cc by | cc by 2 [05]
cc0-1.0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | cc zero | cc zero
cc0-1.0 | publicdomain zero | creativecommons org publicdomain zero 1 0
cc-by-4.0 | creativecommons org | creativecommons org licenses by 4 0
cc-by-3.0 | creativecommons org | creativecommons org licenses by 3 0
cc-by-sa | creativecommons org | creativecommons org licenses by sa \d 0
cc-by-nc | creativecommons org | creativecommons org licenses by nc \d 0
cc-by-nc-sa | creativecommons org | creativecommons org licenses by nc sa \d 0
cc-by-nc-nd | creativecommons org | creativecommons org licenses by nc nd \d 0
cc-by-nd | creativecommons org | creativecommons org licenses by nd \d 0
cc-by-nc-nd | creative commons | creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc-sa | creative commons | creative commons attribution non ?commercial share ?alike
cc-by-nc | creative commons | creative commons attribution non ?commercial
cc-by-nd | creative commons | creative commons attribution no ?deriv(?:ative)?s
cc-by-sa | creative commons | creative commons attribution share ?alike
cc-by-4.0 | creative commons | creative commons attribution 4 0(?: international)?
cc-by-3.0 | creative commons | creative commons attribution 3 0(?: unported)?
cc-by-any | creative commons | creative commons attribution
cc-any | creative commons | creative commons (?:public )?licen[cs]e
cc-any | some rights reserved | some rights reserved
agpl-3.0 | affero general public license | (?:gnu )?affero general public license (?:as published by the free software foundation )?(?:version |v)3
agpl-1.0 | affero general public license | affero general public license (?:version |v)1
agpl | affero general public license | (?:gnu )?affero general public license
agpl-3.0 | agpl | agpl ?v?3(?: 0)?(?: only| or later)?
agpl-3.0 | agplv3 | agplv3
lgpl-3.0 | lesser general public license | (?:gnu )?lesser general public license (?:version |v)3
lgpl-2.1 | lesser general public license | (?:gnu )?lesser general public license (?:version |v)2 1
lgpl | lesser general public license | (?:gnu )?lesser general public license
lgpl-2.0 | library general public license | (?:gnu )?library general public license(?: version 2)?
lgpl-3.0 | lgpl | lgpl 3(?: 0)?(?: only| or later)?
lgpl-2.1 | lgpl | lgpl 2 1(?: only| or later)?
lgpl-3.0 | lgplv3 | lgplv3
lgpl-2.1 | lgplv2 | lgplv2(?: 1)?
gpl-3.0-or-later | general public license | (?:gnu )?general public license (?:as published by the free software foundation )?(?:either )?version 3 (?:of the license )?or (?:at your option )?any later version
gpl-2.0-or-later | general public license | (?:gnu )?general public license (?:as published by the free software foundation )?(?:either )?version 2 (?:of the license )?or (?:at your option )?any later version
gpl-3.0 | general public license | (?:gnu )?general public license (?:version |v)3
gpl-2.0 | general public license | (?:gnu )?general public license (?:version |v)2
gpl-1.0 | general public license | (?:gnu )?general public license (?:version |v)1
gpl-3.0 | gpl | (?:gnu )?gpl (?:version |v)?3(?: 0)?(?: only| or later)?
gpl-2.0 | gpl | (?:gnu )?gpl (?:version |v)?2(?: 0)?(?: only| or later)?
gpl-3.0 | gplv3 | (?:gnu )?gplv3
gpl-2.0 | gplv2 | (?:gnu )?gplv2
gpl-any | gnu gpl | gnu gpl
gfdl-1.3 | free documentation license | (?:gnu )?free documentation license version 1 3
gfdl-1.2 | free documentation license | (?:gnu )?free documentation license version 1 2
gfdl | free documentation license | (?:gnu )?free documentation license
gnu-all-permissive | copying and distribution of this file | copying and distribution of this file with or without modification are permitted
gpl-classpath | classpath | classpath exception
apache-2.0 | apache | apache license version 2 0
apache-2.0 | apache | apache license 2 0
apache-2.0 | apache | apache 2 0(?: licen[cs]ed?)?
apache-2.0 | apache | (?:http |https )?(?:www )?apache org licenses license 2 0
apache-1.1 | apache | apache (?:software )?license (?:version )?1 1
apache-1.0 | apache | apache (?:software )?license (?:version )?1 0
apache-any | apache | apache (?:software )?licen[cs]e
mit | mit license | (?:the )?mit licen[cs]e
mit | mit licence | (?:the )?mit licence
mit | mit licensed | mit licensed
mit | expat | expat licen[cs]e
mit | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | opensource org | opensource org licenses mit
mit-0 | no attribution | mit no attribution
mit-0 | mit 0 license | mit 0 license
x11 | x11 license | (?:the )?x11 license
isc | isc license | (?:the )?isc license
isc | permission to use copy modify and | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
bsd-4-clause | bsd | (?:bsd 4 clause|4 clause bsd)(?: license)?
bsd-3-clause | bsd | (?:bsd 3 clause|3 clause bsd)(?: license)?
bsd-2-clause | bsd | (?:bsd 2 clause|2 clause bsd)(?: license)?
bsd-1-clause | bsd | (?:bsd 1 clause|1 clause bsd)(?: license)?
bsd-0-clause | 0bsd | 0bsd
bsd-0-clause | bsd | (?:bsd zero clause|zero clause bsd)(?: license)?
bsd-3-clause | bsd | (?:new|modified|revised) bsd license
bsd-2-clause | bsd | (?:simplified|freebsd) bsd license
bsd-4-clause | bsd | (?:original|old) bsd license
bsd-any | bsd | bsd (?:style )?licen[cs]ed?
bsd-any | redistribution and use in source and binary forms | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | neither the name of | neither the name of (?:\S+ ){1,12}nor the names of its contributors may be used to endorse
bsd-4-clause | all advertising materials | all advertising materials mentioning features or use of this software must display
mpl-2.0 | mozilla | mozilla public license (?:version |v)?2 0
mpl-1.1 | mozilla | mozilla public license (?:version |v)?1 1
mpl-1.0 | mozilla | mozilla public license (?:version |v)?1 0
mpl-any | mozilla | mozilla public license
mpl-2.0 | mpl | mpl 2 0
mpl-1.1 | mpl | mpl 1 1
epl-2.0 | eclipse | eclipse public license (?:version |v)?2 0
epl-1.0 | eclipse | eclipse public license (?:version |v)?1 0
epl-any | eclipse | eclipse public license
epl-2.0 | epl | epl 2 0
epl-1.0 | epl | epl 1 0
edl-1.0 | eclipse | eclipse distribution license(?: version)?(?: 1 0)?
eupl-1.2 | european union public | european union public licen[cs]e (?:version |v)?1 2
eupl-1.1 | european union public | european union public licen[cs]e (?:version |v)?1 1
eupl-any | european union public | european union public licen[cs]e
eupl-1.2 | eupl | eupl (?:v ?)?1 2
cddl-1.1 | common development and distribution license | common development and distribution license (?:version )?1 1
cddl-1.0 | common development and distribution license | common development and distribution license(?: version)?(?: 1 0)?
cddl-1.0 | cddl | cddl(?: 1 0)?
cpl-1.0 | common public license | common public license(?: version)?(?: 1 0)?
cpal-1.0 | common public attribution license | common public attribution license(?: version)?(?: 1 0)?
ipl-1.0 | ibm public license | ibm public license(?: version)?(?: 1 0)?
osl-3.0 | open software license | open software license (?:version |v ?)?3 0
osl-2.1 | open software license | open software license (?:version |v ?)?2 1
osl-any | open software license | open software license
afl-3.0 | academic free license | academic free license(?: version| v)?(?: 3 0)?
artistic-2.0 | artistic license | artistic license (?:version )?2 0
artistic-1.0 | artistic license | artistic license (?:version )?1 0
artistic-any | artistic license | artistic license
perl | as perl | (?:under )?(?:the )?same terms as perl(?: itself)?
bsl-1.0 | boost software license | boost software license(?: version)?(?: 1 0)?
bsl-1.0 | boost org | boost org license 1 0(?: txt)?
busl-1.1 | business source license | business source license(?: version)?(?: 1 1)?
elastic-2.0 | elastic license | elastic license(?: version)?(?: 2 0)?
sspl-1.0 | server side public license | server side public license(?: version)?(?: 1)?
sspl-1.0 | sspl | sspl(?: v)?(?: ?1)?(?: 0)?
commons-clause | commons clause | commons clause(?: license condition)?(?: v1 0)?
polyform-nc | polyform | polyform noncommercial(?: license)?(?: 1 0 0)?
polyform-sb | polyform | polyform small business(?: license)?(?: 1 0 0)?
fsl-1.1 | functional source license | functional source license(?: version)?(?: 1 1)?
parity-7.0 | parity public license | (?:the )?parity public license(?: 7 0 0)?
prosperity | prosperity public license | (?:the )?prosperity public license
hippocratic | hippocratic license | hippocratic license(?: version)?(?: \d \d)?
zlib | zlib | (?:the )?zlib (?:libpng )?license
zlib | implied warranty | this software is provided as is without any express or implied warranty
libpng | libpng license | libpng license(?: version 2)?
unlicense | unlicense | (?:the )?unlicense(?: org)?
unlicense | free and unencumbered software | this is free and unencumbered software released into the public domain
wtfpl | wtfpl | wtfpl(?: version 2| v2)?
wtfpl | the fuck you want to | do what the fuck you want to public license
beerware | beer ware | beer ware license
beerware | beerware | beerware
public-domain | public domain | (?:released|dedicated|placed) (?:in|in ?to|to) the public domain
public-domain | public domain | (?:is|are) in the public domain
public-domain | public domain | public domain dedication
public-domain | no rights reserved | no rights reserved
public-domain | known copyright | no known copyright(?: restrictions)?
python-2.0 | python software foundation license | python software foundation license(?: version 2)?
python-2.0 | psf license | psf license(?: agreement)?
php-3.01 | php license | php license(?: version)?(?: 3 01)?
ruby | ruby license | (?:the )?ruby license
vim | vim license | (?:the )?vim license
openssl | openssl license | openssl license
postgresql | postgresql license | (?:the )?postgresql license
ncsa | university of illinois | university of illinois ncsa open source license
ncsa | ncsa open source license | ncsa open source license
w3c | w3c | w3c software (?:notice and |and document )?license
ofl-1.1 | sil open font license | sil open font license(?: version)?(?: 1 1)?
ofl-1.1 | ofl 1 1 | ofl 1 1
ubuntu-font | ubuntu font | ubuntu font licen[cs]e
lppl-1.3c | latex project public license | latex project public license(?: version)?(?: 1 3c?)?
ms-pl | microsoft public license | microsoft public license
ms-rl | microsoft reciprocal license | microsoft reciprocal license
apsl-2.0 | apple public source license | apple public source license(?: version)?(?: 2 0)?
npl-1.1 | netscape public license | netscape public license(?: version)?(?: 1 [01])?
qpl-1.0 | q public license | q public license(?: version)?(?: 1 0)?
sleepycat | sleepycat license | (?:the )?sleepycat license
spl-1.0 | sun public license | sun public license(?: version)?(?: 1 0)?
upl-1.0 | universal permissive license | universal permissive license(?: version| v)?(?: 1 0)?
blueoak-1.0.0 | blue oak model license | blue oak model license(?: 1 0 0)?
mulan-2.0 | mulan | mulan (?:psl|permissive software license)(?: v2| version 2)?
cecill-2.1 | cecill | cecill(?: free software license)?(?: version)?(?: 2 1)?
cecill-b | cecill b | cecill b
cecill-c | cecill c | cecill c
etalab-2.0 | licence ouverte | licence ouverte(?: open licence)?(?: version)?(?: 2 0)?
ogl-uk-3.0 | open government | open government licen[cs]e (?:version |v)3(?: 0)?
ogl-any | open government | open government licen[cs]e
odbl-1.0 | open database | open database licen[cs]e(?: version| v)?(?: 1 0)?
odbl-1.0 | odbl | odbl(?: 1 0)?
odc-by-1.0 | open data commons attribution | open data commons attribution licen[cs]e(?: v1 0)?
pddl-1.0 | public domain dedication | (?:open data commons )?public domain dedication and licen[cs]e
cdla-permissive-2.0 | community data license agreement | community data license agreement permissive(?: version)?(?: [12] 0)?
cdla-sharing-1.0 | community data license agreement | community data license agreement sharing(?: version)?(?: 1 0)?
dl-de-by-2.0 | datenlizenz deutschland | datenlizenz deutschland namensnennung(?: version)?(?: 2 0)?
dl-de-zero-2.0 | datenlizenz deutschland | datenlizenz deutschland zero(?: version)?(?: 2 0)?
openrail | openrail | (?:bigscience |creativeml )?openrail(?: m)?(?: license)?
llama | llama | llama (?:\d )?(?:\d )?community license(?: agreement)?
gemma | gemma terms of use | gemma terms of use
proprietary | proprietary and confidential | proprietary and confidential
proprietary | unauthorized copying | unauthorized copying of this file via any medium is strictly prohibited
proprietary | may not be reproduced | may not be reproduced (?:distributed |stored |transmitted |or |in ){1,6}
reserved-de | alle rechte vorbehalten | alle rechte vorbehalten
reserved-fr | tous droits | tous droits réservés
reserved-es | todos los derechos reservados | todos los derechos reservados
copyright | copyright | copyright (?:c |© )?(?:19|20)\d\d(?: (?:19|20)\d\d)*
copyright | copyright | copyright (?:c|©)
warranty | of any kind | (?:provided )?(?:as is )?without warrant(?:y|ies) (?:or conditions )?of any kind
spdx | spdx license identifier | spdx license identifier \S+
licensed | licensed under | licensed under (?:the )?terms? of
licensed | see the license | see the license(?: file)? for (?:the )?(?:specific language|details|more information)
licensed | license agreement | end user license agreement
"""


def rules() -> list[tuple[str, str, str]]:
    """Label, keyword and pattern of every rule, by priority."""
    return [tuple(part.strip() for part in line.split(" | ")) for line in RULES_TEXT.strip().splitlines()]
