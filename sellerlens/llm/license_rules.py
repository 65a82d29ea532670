"""Signatures of software and content licenses.

Each line has the license, a word or phrase that every match contains, the kind of
signature, and a regular expression. Texts come as lower-case words with one space
between them, so "GPL-3.0" reads "gpl 3 0". A match covers whole words.

Kinds, the strongest first: ``text`` is wording of the license or its notice, ``tag`` an
identifier or an address, ``name`` the full name, ``mention`` a name that leaves the
version or the very license open. Earlier lines win over later ones of the same kind.
"""

RULES = """
MIT | hereby granted | text | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
MIT | substantial portions | text | (the )?above copyright notice and this permission notice( including the next paragraph)? shall be included in all copies or substantial portions of the software
MIT | spdx license identifier | tag | spdx license identifier mit
MIT | opensource org | tag | opensource org licenses?( php)? mit( license)?( php)?
MIT | mit license | name | (released|licensed|distributed|available) under( the)?( terms of)?( the)? mit license
MIT | mit license | name | (the )?mit license( mit)?
MIT | expat license | name | (the )?expat license
MIT | mit licen | mention | mit licen[cs]ed?
MIT-0 | spdx license identifier | tag | spdx license identifier mit 0
MIT-0 | mit no attribution | name | mit no attribution( license)?
X11 | spdx license identifier | tag | spdx license identifier x11
X11 | x11 license | name | (the )?x11 license
X11 | x consortium | text | except as contained in this notice the name of the x consortium shall not be used in advertising
ISC | with or without fee | text | permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted
ISC | spdx license identifier | tag | spdx license identifier isc
ISC | opensource org | tag | opensource org licenses? isc( license)?
ISC | isc license | name | (the )?isc license
0BSD | spdx license identifier | tag | spdx license identifier 0bsd
0BSD | zero clause bsd | name | (the )?zero clause bsd( license)?
BSD-2-Clause | following disclaimer | text | redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution
BSD-2-Clause | spdx license identifier | tag | spdx license identifier bsd 2 clause
BSD-2-Clause | opensource org | tag | opensource org licenses? bsd 2 clause
BSD-2-Clause | bsd | name | (the )?(bsd 2 clause|2 clause bsd|simplified bsd|freebsd)( license)?
BSD-3-Clause | endorse or promote | text | neither the names?( of)?( the)? .{0,80}nor the names of (its|their|any) contributors may be used to endorse or promote products derived from this software
BSD-3-Clause | spdx license identifier | tag | spdx license identifier bsd 3 clause
BSD-3-Clause | opensource org | tag | opensource org licenses? bsd 3 clause
BSD-3-Clause | bsd | name | (the )?(bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)( license)?
BSD-4-Clause | following acknowledgement | text | all advertising materials mentioning features or use of this software must display the following acknowledgement
BSD-4-Clause | spdx license identifier | tag | spdx license identifier bsd 4 clause
BSD-4-Clause | bsd | name | (the )?(bsd 4 clause|4 clause bsd|original bsd|old bsd)( license)?
BSD | redistribution and use | text | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
BSD | bsd | mention | (the )?bsd( style)? licen[cs]ed?
Apache-2.0 | apache license version 2 0 | text | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
Apache-2.0 | apache license | text | apache license version 2 0 january 2004
Apache-2.0 | spdx license identifier | tag | spdx license identifier apache 2 0
Apache-2.0 | apache org licenses | tag | apache org licenses license 2 0( txt| html)?
Apache-2.0 | opensource org | tag | opensource org licenses? apache 2 0
Apache-2.0 | apache | name | (the )?apache( software)? licen[cs]e( version| v)? 2( 0)?
Apache-2.0 | apache | name | (the )?apache (license v2|2 0 license|2 license)
Apache-1.1 | spdx license identifier | tag | spdx license identifier apache 1 1
Apache-1.1 | apache | name | (the )?apache software license version 1 1
Apache-1.0 | spdx license identifier | tag | spdx license identifier apache 1 0
Apache | apache licen | mention | (the )?apache licen[cs]ed?
GPL-2.0-only | spdx license identifier | tag | spdx license identifier gpl 2 0( only)?
GPL-2.0-or-later | spdx license identifier | tag | spdx license identifier gpl 2 0 or later
GPL-2.0-or-later | either version 2 of | text | gnu general public license as published by the free software foundation either version 2 of the license or( at your option)? any later version
GPL-2.0-only | version 2 of the license | text | gnu general public license as published by the free software foundation version 2 of the license
GPL-2.0-only | public license | text | gnu general public license version 2 june 1991
GPL-2.0-only | gnu org licenses | tag | gnu org licenses( old licenses)? gpl 2 0( en)?( html| txt)?
GPL-2.0-only | general public license | name | (the )?gnu general public license( version| v)? 2( 0)?
GPL-2.0-only | gpl | name | (the )?(gnu )?(gplv2|gpl v2|gpl 2 0|gpl version 2)
GPL-3.0-only | spdx license identifier | tag | spdx license identifier gpl 3 0( only)?
GPL-3.0-or-later | spdx license identifier | tag | spdx license identifier gpl 3 0 or later
GPL-3.0-or-later | either version 3 of | text | gnu general public license as published by the free software foundation either version 3 of the license or( at your option)? any later version
GPL-3.0-only | version 3 of the license | text | gnu general public license as published by the free software foundation version 3 of the license
GPL-3.0-only | public license | text | gnu general public license version 3 29 june 2007
GPL-3.0-only | gnu org licenses | tag | gnu org licenses gpl 3 0( en)?( html| txt)?
GPL-3.0-only | general public license | name | (the )?gnu general public license( version| v)? 3( 0)?
GPL-3.0-only | gpl | name | (the )?(gnu )?(gplv3|gpl v3|gpl 3 0|gpl version 3)
GPL-1.0-only | spdx license identifier | tag | spdx license identifier gpl 1 0( only)?
GPL-1.0-only | general public license | name | (the )?gnu general public license( version| v)? 1( 0)?
GPL | received a copy | text | you should have received a copy of the gnu general public license along with this program
GPL | gnu org | tag | gnu org (licenses|copyleft) gpl( html| txt)?
GPL | general public license | mention | (the )?gnu general public license
GPL | gpl | mention | (the )?(gnu )?gpl( license[ds]?)?
LGPL-2.0-only | spdx license identifier | tag | spdx license identifier lgpl 2 0( only| or later)?
LGPL-2.0-only | library general public license | name | (the )?gnu library general public license( version 2)?( 0)?
LGPL-2.1-only | spdx license identifier | tag | spdx license identifier lgpl 2 1( only)?
LGPL-2.1-or-later | spdx license identifier | tag | spdx license identifier lgpl 2 1 or later
LGPL-2.1-or-later | either version 2 1 of | text | gnu lesser general public license as published by the free software foundation either version 2 1 of the license or( at your option)? any later version
LGPL-2.1-only | gnu org licenses | tag | gnu org licenses( old licenses)? lgpl 2 1( en)?( html| txt)?
LGPL-2.1-only | lesser general public license | name | (the )?gnu lesser general public license( version| v)? 2 1
LGPL-2.1-only | lgpl | name | (the )?(gnu )?(lgplv2 1|lgpl v2 1|lgpl 2 1)
LGPL-3.0-only | spdx license identifier | tag | spdx license identifier lgpl 3 0( only)?
LGPL-3.0-or-later | spdx license identifier | tag | spdx license identifier lgpl 3 0 or later
LGPL-3.0-or-later | either version 3 of | text | gnu lesser general public license as published by the free software foundation either version 3 of the license or( at your option)? any later version
LGPL-3.0-only | gnu org licenses | tag | gnu org licenses lgpl 3 0( en)?( html| txt)?
LGPL-3.0-only | lesser general public license | name | (the )?gnu lesser general public license( version| v)? 3( 0)?
LGPL-3.0-only | lgpl | name | (the )?(gnu )?(lgplv3|lgpl v3|lgpl 3 0)
LGPL | lesser general public license | mention | (the )?(gnu )?lesser general public license
LGPL | lgpl | mention | (the )?(gnu )?lgpl( license[ds]?)?
AGPL-3.0-only | spdx license identifier | tag | spdx license identifier agpl 3 0( only)?
AGPL-3.0-or-later | spdx license identifier | tag | spdx license identifier agpl 3 0 or later
AGPL-3.0-or-later | either version 3 of | text | gnu affero general public license as published by the free software foundation either version 3 of the license or( at your option)? any later version
AGPL-3.0-only | gnu org licenses | tag | gnu org licenses agpl( 3 0)?( en)?( html| txt)?
AGPL-3.0-only | affero general public license | name | (the )?gnu affero general public license( version| v)? 3( 0)?
AGPL-3.0-only | agpl | name | (the )?(gnu )?(agplv3|agpl v3|agpl 3 0)
AGPL | affero general public license | mention | (the )?(gnu )?affero general public license
AGPL | agpl | mention | (the )?(gnu )?agpl( license[ds]?)?
GFDL-1.3 | spdx license identifier | tag | spdx license identifier gfdl 1 3( only| or later)?
GFDL-1.3 | free documentation license | text | copy distribute and or modify this document under the terms of the gnu free documentation license version 1 3
GFDL-1.2 | free documentation license | text | copy distribute and or modify this document under the terms of the gnu free documentation license version 1 2
GFDL | gnu org | tag | gnu org (licenses|copyleft) fdl( 1 [0-9])?( html| txt)?
GFDL | free documentation license | mention | (the )?gnu free documentation license
MPL-2.0 | mozilla public license | text | this source code form is subject to the terms of the mozilla public license v 2 0
MPL-2.0 | mozilla org | tag | mozilla org( en us)? mpl 2 0
MPL-2.0 | spdx license identifier | tag | spdx license identifier mpl 2 0( no copyleft exception)?
MPL-2.0 | mozilla public license | name | (the )?mozilla public license( version| v)? 2( 0)?
MPL-2.0 | mpl | name | (the )?(mplv2|mpl v2|mpl 2 0)
MPL-1.1 | mozilla public license | text | the contents of this file are subject to the mozilla public license version 1 1
MPL-1.1 | spdx license identifier | tag | spdx license identifier mpl 1 1
MPL-1.1 | mozilla public license | name | (the )?mozilla public license( version| v)? 1 1
MPL-1.0 | mozilla public license | name | (the )?mozilla public license( version| v)? 1 0
MPL | mozilla public license | mention | (the )?mozilla public license
EPL-2.0 | eclipse org | tag | eclipse org legal epl (2 0|v20)( html)?
EPL-2.0 | spdx license identifier | tag | spdx license identifier epl 2 0
EPL-2.0 | eclipse public license | name | (the )?eclipse public license( version| v)? 2( 0)?
EPL-1.0 | eclipse org | tag | eclipse org legal epl (1 0|v10)( html)?
EPL-1.0 | spdx license identifier | tag | spdx license identifier epl 1 0
EPL-1.0 | eclipse public license | name | (the )?eclipse public license( version| v)? 1( 0)?
EPL | eclipse public license | mention | (the )?eclipse public license
EDL-1.0 | eclipse distribution license | name | (the )?eclipse distribution license( version| v)?( 1 0)?
CDDL-1.0 | spdx license identifier | tag | spdx license identifier cddl 1 0
CDDL-1.1 | spdx license identifier | tag | spdx license identifier cddl 1 1
CDDL-1.0 | common development and distribution license | name | (the )?common development and distribution license( cddl)?( version| v)? 1 0
CDDL-1.1 | common development and distribution license | name | (the )?common development and distribution license( cddl)?( version| v)? 1 1
CDDL | common development and distribution license | mention | (the )?common development and distribution license
CDDL | cddl | mention | (the )?cddl( license)?
CPL-1.0 | common public license | name | (the )?common public license( version| v)?( 1 0)?
IPL-1.0 | ibm public license | name | (the )?ibm public license( version| v)?( 1 0)?
EUPL-1.2 | spdx license identifier | tag | spdx license identifier eupl 1 2
EUPL-1.2 | european union public licen | name | (the )?european union public licen[cs]e( eupl)?( version| v)? 1 2
EUPL-1.1 | european union public licen | name | (the )?european union public licen[cs]e( eupl)?( version| v)? 1 1
EUPL | european union public licen | mention | (the )?european union public licen[cs]e
EUPL | eupl | mention | (the )?eupl
OSL-3.0 | spdx license identifier | tag | spdx license identifier osl 3 0
OSL-3.0 | open software license | name | (the )?open software license( version| v)? 3( 0)?
AFL-3.0 | spdx license identifier | tag | spdx license identifier afl 3 0
AFL-3.0 | academic free license | name | (the )?academic free license( version| v)? 3( 0)?
AFL | academic free license | mention | (the )?academic free license
Artistic-2.0 | spdx license identifier | tag | spdx license identifier artistic 2 0
Artistic-2.0 | artistic license | name | (the )?artistic license( version| v)? 2( 0)?
Artistic-1.0 | artistic license | name | (the )?artistic license( version| v)? 1( 0)?
Artistic | artistic license | mention | (the )?(perl )?artistic license
Artistic | same terms as perl | text | redistribute it and or modify it under the same terms as perl itself
BSL-1.0 | boost software license | text | distributed under the boost software license version 1 0
BSL-1.0 | boost org | tag | boost org license 1 0 txt
BSL-1.0 | spdx license identifier | tag | spdx license identifier bsl 1 0
BSL-1.0 | boost software license | name | (the )?boost software license( version| v)?( 1 0)?
BUSL-1.1 | spdx license identifier | tag | spdx license identifier busl 1 1
BUSL-1.1 | business source license | name | (the )?business source license( version| v)?( 1 1)?
SSPL-1.0 | spdx license identifier | tag | spdx license identifier sspl 1 0
SSPL-1.0 | server side public license | name | (the )?server side public license( version| v)?( 1)?
Elastic-2.0 | spdx license identifier | tag | spdx license identifier elastic 2 0
Elastic-2.0 | elastic license | name | (the )?elastic license( version| v)?( 2 0| 2)?
Zlib | arising from the use | text | in no event will the authors be held liable for any damages arising from the use of this software
Zlib | origin of this software | text | the origin of this software must not be misrepresented you must not claim that you wrote the original software
Zlib | spdx license identifier | tag | spdx license identifier zlib
Zlib | zlib | name | (the )?zlib( libpng)? license
Libpng | spdx license identifier | tag | spdx license identifier libpng( 2 0)?
Libpng | libpng license | name | (the )?libpng license
Unlicense | unencumbered | text | this is free and unencumbered software released into the public domain
Unlicense | unlicense org | tag | unlicense org
Unlicense | spdx license identifier | tag | spdx license identifier unlicense
Unlicense | unlicense | name | the unlicense
WTFPL | do what the fuck | name | (the )?do what the fuck you want to public license
WTFPL | wtfpl | tag | (spdx license identifier )?wtfpl
CC0-1.0 | creativecommons org | tag | creativecommons org publicdomain zero 1 0( legalcode)?
CC0-1.0 | spdx license identifier | tag | spdx license identifier cc0 1 0
CC0-1.0 | cc0 | name | (creative commons )?cc0( 1 0)?( universal)?
CC0-1.0 | waived all copyright | text | has waived all copyright and related or neighboring rights
CC-PDM-1.0 | creativecommons org | tag | creativecommons org publicdomain mark 1 0
CC-BY-4.0 | creativecommons org | tag | creativecommons org licenses by 4 0( legalcode| deed( [a-z]{2})?)?
CC-BY-4.0 | spdx license identifier | tag | spdx license identifier cc by 4 0
CC-BY-4.0 | attribution 4 0 | name | (creative commons )?attribution 4 0 international( license)?
CC-BY-4.0 | cc by 4 0 | name | (creative commons )?cc by 4 0
CC-BY-3.0 | creativecommons org | tag | creativecommons org licenses by 3 0( [a-z]{2})?( legalcode)?
CC-BY-3.0 | attribution 3 0 | name | (creative commons )?attribution 3 0( unported)?( license)?
CC-BY-3.0 | cc by 3 0 | name | (creative commons )?cc by 3 0
CC-BY-2.0 | creativecommons org | tag | creativecommons org licenses by 2 [05]( [a-z]{2})?( legalcode)?
CC-BY-2.0 | cc by 2 0 | name | (creative commons )?cc by 2 0
CC-BY-SA-4.0 | creativecommons org | tag | creativecommons org licenses by sa 4 0( legalcode| deed( [a-z]{2})?)?
CC-BY-SA-4.0 | spdx license identifier | tag | spdx license identifier cc by sa 4 0
CC-BY-SA-4.0 | sharealike 4 0 | name | (creative commons )?attribution sharealike 4 0 international( license)?
CC-BY-SA-4.0 | cc by sa 4 0 | name | (creative commons )?cc by sa 4 0
CC-BY-SA-3.0 | creativecommons org | tag | creativecommons org licenses by sa 3 0( [a-z]{2})?( legalcode)?
CC-BY-SA-3.0 | sharealike 3 0 | name | (creative commons )?attribution sharealike 3 0( unported)?( license)?
CC-BY-SA-3.0 | cc by sa 3 0 | name | (creative commons )?cc by sa 3 0
CC-BY-SA | cc by sa | mention | (creative commons )?cc by sa
CC-BY-NC-4.0 | creativecommons org | tag | creativecommons org licenses by nc 4 0( legalcode| deed( [a-z]{2})?)?
CC-BY-NC-4.0 | noncommercial 4 0 | name | (creative commons )?attribution noncommercial 4 0 international( license)?
CC-BY-NC-4.0 | cc by nc 4 0 | name | (creative commons )?cc by nc 4 0
CC-BY-NC | cc by nc | mention | (creative commons )?cc by nc
CC-BY-NC-SA-4.0 | creativecommons org | tag | creativecommons org licenses by nc sa 4 0( legalcode| deed( [a-z]{2})?)?
CC-BY-NC-SA-4.0 | noncommercial sharealike 4 0 | name | (creative commons )?attribution noncommercial sharealike 4 0 international( license)?
CC-BY-NC-SA-4.0 | cc by nc sa 4 0 | name | (creative commons )?cc by nc sa 4 0
CC-BY-NC-SA | cc by nc sa | mention | (creative commons )?cc by nc sa
CC-BY-NC-ND-4.0 | creativecommons org | tag | creativecommons org licenses by nc nd 4 0( legalcode| deed( [a-z]{2})?)?
CC-BY-NC-ND-4.0 | cc by nc nd 4 0 | name | (creative commons )?cc by nc nd 4 0
CC-BY-NC-ND | cc by nc nd | mention | (creative commons )?cc by nc nd
CC-BY-ND-4.0 | creativecommons org | tag | creativecommons org licenses by nd 4 0( legalcode| deed( [a-z]{2})?)?
CC-BY-ND-4.0 | cc by nd 4 0 | name | (creative commons )?cc by nd 4 0
CC-BY-ND | cc by nd | mention | (creative commons )?cc by nd
CC-BY | cc by | mention | (creative commons )?cc by
Creative-Commons | creative commons | mention | (licensed )?under a creative commons( attribution)? license
Public-Domain | public domain | text | (is|are|been|hereby) (placed|released|dedicated)( in| into| to)? the public domain
Public-Domain | public domain | mention | public domain
ODbL-1.0 | opendatacommons org | tag | opendatacommons org licenses odbl( 1 0)?
ODbL-1.0 | open database license | name | (the )?open( data commons open)? database license( odbl)?( v1 0)?
ODC-By-1.0 | opendatacommons org | tag | opendatacommons org licenses by( 1 0)?
PDDL-1.0 | opendatacommons org | tag | opendatacommons org licenses pddl( 1 0)?
OGL-UK-3.0 | open government licen | name | (the )?open government licen[cs]e( version| v)? ?3 0
OGL | open government licen | mention | (the )?open government licen[cs]e
OFL-1.1 | sil open font license | text | this font software is licensed under the sil open font license version 1 1
OFL-1.1 | scripts sil org | tag | scripts sil org ofl
OFL-1.1 | spdx license identifier | tag | spdx license identifier ofl 1 1
OFL-1.1 | open font license | name | (the )?(sil )?open font license( version| v)?( 1 1)?
Python-2.0 | spdx license identifier | tag | spdx license identifier (python 2 0|psf 2 0)
Python-2.0 | python software foundation license | name | (the )?python software foundation license( version| v)?( 2)?
Python-2.0 | psf license | name | (the )?psf license( agreement)?
PHP-3.01 | php license | name | (the )?php license( version| v)?( 3 01)?
Ruby | ruby license | name | (the )?ruby license
PostgreSQL | postgresql licen | name | (the )?postgresql licen[cs]e
PostgreSQL | spdx license identifier | tag | spdx license identifier postgresql
NCSA | illinois | name | (the )?university of illinois( ncsa)? open source license
MS-PL | microsoft public license | name | (the )?microsoft public license( ms pl)?
MS-RL | microsoft reciprocal license | name | (the )?microsoft reciprocal license( ms rl)?
LPPL-1.3c | latex project public license | text | distributed and or modified under the conditions of the latex project public license either version 1 3
LPPL-1.3c | latex project org | tag | latex project org lppl( txt)?
LPPL | latex project public license | mention | (the )?latex project public license
MulanPSL-2.0 | mulan | name | (the )?mulan( permissive software license|psl)( version| v)?( 2)?
Vim | vim license | name | (the )?vim license
OpenSSL | openssl license | name | (the )?openssl license
OpenRAIL | openrail | name | (the )?(creativeml |bigscience |bigcode )?openrail( m)?( license)?
Commons-Clause | commons clause | name | (the )?commons clause( license)?( condition)?( v1 0)?
Proprietary | confidential and proprietary | text | (this (software|document|file) is )?confidential and proprietary( information)?
Proprietary | unauthorized copying | text | unauthorized copying of this (file|software|document) via any medium is strictly prohibited
All-Rights-Reserved | all rights reserved | mention | all rights reserved
"""
