"""License detection rules, ordered from most to least specific.

Each line has the format `label; evidence; keywords; pattern`. An indented line continues the
previous pattern. Patterns are regular expressions over lowercase words: a space matches any word
separator, so `2 0` matches "2.0", and `\\w+` matches any word. A rule is evaluated only on texts
that contain all of its keywords, where `a|b` accepts either word.
"""

import re
from dataclasses import dataclass

# Confidence score for each evidence type.
TAG = 1.0
TEXT = 0.95
URL = 0.9
NAME = 0.85
SHORT = 0.7
HINT = 0.4
EVIDENCE_CONFIDENCE = {
    "tag": TAG,
    "text": TEXT,
    "url": URL,
    "name": NAME,
    "short": SHORT,
    "hint": HINT,
}

# Shared regex fragments, expanded when the rules are parsed.
PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "VERSION": "(?:version |ver |v ?)?",
    "SPDX": "spdx license identifier",
    "LATER": "or (?:at your option )?(?:any )?later(?: version)?",
    "BY_FSF": "(?:as published by the free software foundation (?:either )?)?",
    "COMMONS": "creative commons",
    "CC_SITE": "creativecommons org licenses",
    "CC_EDITION": "(?: [1-4] [05])?",
    "NONCOMMERCIAL": "non ?commercial",
    "NODERIVATIVES": "no ?deriv(?:s|atives|ative works)",
    "SHAREALIKE": "share ?alike",
    "UNDER": "(?:licen[cs]ed|released|distributed|available|published) under (?:the )?",
}


@dataclass(frozen=True)
class LicenseRule:
    """A rule that labels `pattern` matches in texts containing the required `keywords`."""

    label: str
    confidence: float
    keywords: str
    pattern: str

    @property
    def gates(self) -> list[list[str]]:
        """Keyword groups for prefiltering. A text must contain at least one word from each."""
        return [group.split("|") for group in self.keywords.split()]


def parse_rules(definitions: str) -> tuple[LicenseRule, ...]:
    """Parse rule definitions and expand their macros. See the module docstring for the format."""
    macro_regex = re.compile("|".join(PATTERN_MACROS))
    rules = []
    for line in filter(None, re.sub(r"\n +", " ", definitions).splitlines()):
        label, evidence, keywords, pattern = line.split("; ")
        pattern = macro_regex.sub(lambda match: PATTERN_MACROS[match[0]], pattern)
        rules.append(
            LicenseRule(label, EVIDENCE_CONFIDENCE[evidence], keywords, pattern)
        )
    return tuple(rules)


_IDENTIFIERS = r"""
0bsd; tag; spdx; SPDX 0bsd
agpl-3.0-or-later; tag; spdx; SPDX agpl 3 0 or later
agpl-3.0; tag; spdx; SPDX agpl 3 0(?: only)?
apache-2.0-llvm; tag; spdx; SPDX apache 2 0 with llvm exception
apache-2.0; tag; spdx; SPDX apache 2 0
artistic-2.0; tag; spdx; SPDX artistic 2 0
bsd-2-clause; tag; spdx; SPDX bsd 2 clause
bsd-3-clause; tag; spdx; SPDX bsd 3 clause
bsd-4-clause; tag; spdx; SPDX bsd 4 clause
bsl-1.0; tag; spdx; SPDX bsl 1 0
busl-1.1; tag; spdx; SPDX busl 1 1
cc0; tag; spdx; SPDX cc0 1 0
cddl; tag; spdx; SPDX cddl 1 [01]
epl-1.0; tag; spdx; SPDX epl 1 0
epl-2.0; tag; spdx; SPDX epl 2 0
eupl; tag; spdx; SPDX eupl 1 [0-2]
gpl-2.0-or-later; tag; spdx; SPDX gpl 2 0 or later
gpl-2.0; tag; spdx; SPDX gpl 2 0(?: only)?
gpl-3.0-or-later; tag; spdx; SPDX gpl 3 0 or later
gpl-3.0; tag; spdx; SPDX gpl 3 0(?: only)?
isc; tag; spdx; SPDX isc
lgpl-2.1; tag; spdx; SPDX lgpl 2 1(?: only| or later)?
lgpl-3.0; tag; spdx; SPDX lgpl 3 0(?: only| or later)?
mit-0; tag; spdx; SPDX mit 0
mit; tag; spdx; SPDX mit
mpl-2.0; tag; spdx; SPDX mpl 2 0
ofl; tag; spdx; SPDX ofl 1 [01]
postgresql; tag; spdx; SPDX postgresql
unlicense; tag; spdx; SPDX unlicense
zlib; tag; spdx; SPDX zlib
"""

_CREATIVE_COMMONS = r"""
cc-by-nc-nd; url; creativecommons; CC_SITE by (?:nc nd|nd nc)CC_EDITION
cc-by-nc-sa; url; creativecommons; CC_SITE by nc saCC_EDITION
cc-by-nc; url; creativecommons; CC_SITE by ncCC_EDITION
cc-by-nd; url; creativecommons; CC_SITE by ndCC_EDITION
cc-by-sa; url; creativecommons; CC_SITE by saCC_EDITION
cc-by; url; creativecommons; CC_SITE byCC_EDITION
cc0; url; creativecommons; creativecommons org publicdomain zero(?: 1 0)?
public-domain; url; creativecommons; creativecommons org (?:publicdomain mark|licenses publicdomain)
cc-by-nc-nd; name; attribution; (?:COMMONS )?attribution NONCOMMERCIAL NODERIVATIVESCC_EDITION
cc-by-nc-sa; name; attribution; (?:COMMONS )?attribution NONCOMMERCIAL SHAREALIKECC_EDITION
cc-by-nc; name; attribution; (?:COMMONS )?attribution NONCOMMERCIALCC_EDITION
cc-by-nd; name; attribution; (?:COMMONS )?attribution NODERIVATIVESCC_EDITION
cc-by-sa; name; attribution; (?:COMMONS )?attribution SHAREALIKECC_EDITION
cc-by-nc-nd; name; namensnennung; namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-sa; name; namensnennung; namensnennung nicht ?kommerziell weitergabe unter gleichen
cc-by-nc; name; namensnennung; namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)
cc-by-nd; name; namensnennung; namensnennung keine ?bearbeitung(?:en)?
cc-by-sa; name; namensnennung; namensnennung weitergabe unter gleichen bedingungen
cc-by-nc-nd; name; commerciale; attribution pas d(?: |’)utilisation commerciale pas de modification
cc-by-nc-sa; name; commerciale; attribution pas d(?: |’)utilisation commerciale partage dans les
cc-by-nc; name; commerciale; (?:attribution|paternité) pas d(?: |’)utilisation commerciale
cc-by-nd; name; modification; (?:attribution|paternité) pas de modification
cc-by-sa; name; partage; (?:attribution|paternité) partage dans les mêmes conditions
cc-by-nc-nd; name; atribución|reconocimiento; (?:atribución|reconocimiento) no ?comercial
  sin ?(?:derivadas|obra ?derivada)
cc-by-nc-sa; name; atribución|reconocimiento; (?:atribución|reconocimiento) no ?comercial
  compartir ?igual
cc-by-nc; name; atribución|reconocimiento; (?:atribución|reconocimiento) no ?comercial
cc-by-nd; name; atribución|reconocimiento; (?:atribución|reconocimiento) sin ?derivadas
cc-by-sa; name; atribución|reconocimiento; (?:atribución|reconocimiento) compartir ?igual
cc-by; name; commons; COMMONS (?:attribution|namensnennung|atribución|reconocimiento)CC_EDITION
cc-by; name; attribution; attribution [2-4] [05] (?:international|unported|generic)
cc0; name; commons; COMMONS (?:zero|cc0)(?: v?1 0)?(?: universal)?
cc0; text; waived; waived all copyright and related or neighbou?ring rights
cc-sampling; name; commons; COMMONS (?:NONCOMMERCIAL )?sampling(?: plus)?
cc-by-nc-nd; short; cc; cc by nc ndCC_EDITION
cc-by-nc-sa; short; cc; cc by nc saCC_EDITION
cc-by-nc; short; cc; cc by ncCC_EDITION
cc-by-nd; short; cc; cc by ndCC_EDITION
cc-by-sa; short; cc; cc by saCC_EDITION
cc-by; short; cc; cc byCC_EDITION
cc0; short; cc|cc0; (?:cc0|cc zero)(?: 1 0)?
creative-commons; hint; commons; COMMONS (?:public )?(?:LICENSE|lizenz)|licenc(?:e|ia) COMMONS
"""

_COPYLEFT = r"""
agpl-3.0-or-later; name; affero; (?:gnu )?affero general public LICENSE BY_FSFVERSION3(?: 0)?
  (?:of the license )?LATER
agpl-3.0; name; affero; (?:gnu )?affero (?:general public LICENSE|gpl) BY_FSFVERSION3(?: 0)?
agpl; name; affero; (?:gnu )?affero (?:general public LICENSE|gpl)
lgpl-3.0; name; lesser; (?:gnu )?lesser general public LICENSE BY_FSFVERSION3(?: 0)?
lgpl-2.1; name; lesser; (?:gnu )?lesser general public LICENSE BY_FSFVERSION2 1
lgpl-2.0; name; library general; (?:gnu )?library general public LICENSE BY_FSFVERSION2(?: 0)?
lgpl; name; lesser|library general; (?:gnu )?(?:lesser|library) (?:gnu )?general public LICENSE
gpl-3.0-or-later; name; general license|licence; (?:gnu )?general public LICENSE
  BY_FSFVERSION3(?: 0)? (?:of the license )?LATER
gpl-2.0-or-later; name; general license|licence; (?:gnu )?general public LICENSE
  BY_FSFVERSION2(?: 0)? (?:of the license )?LATER
gpl-3.0; name; general license|licence; (?:gnu )?general public LICENSE BY_FSFVERSION3(?: 0)?
gpl-2.0; name; general license|licence; (?:gnu )?general public LICENSE BY_FSFVERSION2(?: 0)?
gpl-1.0; name; general license|licence; (?:gnu )?general public LICENSE BY_FSFVERSION1(?: 0)?
gpl-3.0; name; gnu; version 3 of the gnu general public LICENSE
gpl-2.0; name; gnu; version 2 of the gnu general public LICENSE
gpl; name; public license|licence; (?:gnu general|gnu|general) public LICENSE
gpl; name; gnu; licence publique générale gnu|licencia pública general (?:de )?gnu
agpl; url; gnu; gnu org licenses agpl(?: 3 0)?
lgpl-2.1; url; gnu; gnu org licenses (?:old licenses )?lgpl 2 1
lgpl; url; gnu; gnu org (?:licenses lgpl(?: 3 0)?|copyleft lesser)
gpl-2.0; url; gnu; gnu org licenses (?:old licenses )?gpl 2 0
gpl-3.0; url; gnu; gnu org licenses gpl 3 0
gpl; url; gnu; gnu org (?:licenses|copyleft) gpl
gfdl; url; gnu; gnu org (?:licenses|copyleft) fdl
agpl-3.0; short; agpl|agpl3|agplv3; agpl ?v?3(?: 0)?
agpl; short; agpl; agpl
lgpl-3.0; short; lgpl|lgpl3|lgplv3; lgpl ?v?3(?: 0)?
lgpl-2.1; short; lgpl|lgpl2|lgplv2; lgpl ?v?2 1
lgpl; short; lgpl; lgpl
gpl-3.0-or-later; short; gpl|gpl3|gplv3; gpl ?v?3(?: 0)? LATER
gpl-2.0-or-later; short; gpl|gpl2|gplv2; gpl ?v?2(?: 0)? LATER
gpl-3.0; short; gpl|gpl3|gplv3; gpl(?: version | ?v?)3(?: 0)?
gpl-2.0; short; gpl|gpl2|gplv2; gpl(?: version | ?v?)2(?: 0)?
gpl; short; gpl; gnu gpl|gpl licen[cs]ed?|UNDERgpl
classpath-exception; name; classpath; classpath exception
gcc-exception; name; gcc; gcc runtime library exception
gfdl; name; documentation; (?:gnu )?free documentation LICENSE(?: VERSION1 [1-3])?
gfdl; text; invariant; with no invariant sections no front cover texts
gfdl; short; gfdl|fdl; gfdl|gnu fdl
mpl-2.0; name; mozilla; mozilla public LICENSE VERSION2(?: 0)?
mpl-1.1; name; mozilla; mozilla public LICENSE VERSION1 1
mpl; name; mozilla; mozilla public LICENSE
mpl-2.0; url; mozilla; mozilla org (?:en us )?mpl 2 0
mpl-2.0; short; mpl|mplv2; mpl(?: v?|v)2(?: 0)?
mpl-1.1; short; mpl; mpl v?1 1
npl; name; netscape; netscape public LICENSE
epl-2.0; name; eclipse; eclipse public LICENSE VERSION2(?: 0)?
epl-1.0; name; eclipse; eclipse public LICENSE VERSION1(?: 0)?
epl; name; eclipse; eclipse public LICENSE
epl-2.0; url; eclipse; eclipse org legal epl (?:2 0|v20)
epl-1.0; url; eclipse; eclipse org legal epl v10
cpl-1.0; name; common license|licence; common public LICENSE(?: VERSION1 0)?
cpal-1.0; name; attribution; common public attribution LICENSE
ipl-1.0; name; ibm; ibm public LICENSE
cddl; name; distribution license|licence; common development and distribution LICENSE
cddl; short; cddl; cddl (?:VERSION1 [01]|LICENSE)
eupl; name; european license|licence; european union public LICENSE(?: VERSION1 [0-2])?
eupl; short; eupl; eupl(?: VERSION1 [0-2])?
cecill-b; name; cecill; cecill b
cecill-c; name; cecill; cecill c
cecill; name; cecill; cecill (?:LICENSE|VERSION[12] [01])|licence cecill
osl; name; software license|licence; open software LICENSE VERSION[1-3] [01]
qpl; name; q license|licence; q public LICENSE
rpl; name; reciprocal; reciprocal public LICENSE
ms-rl; name; reciprocal; microsoft reciprocal LICENSE
apsl; name; apple; apple public source LICENSE
spl; name; sun license|licence; sun public LICENSE
sleepycat; name; sleepycat; sleepycat (?:public )?LICENSE
erlpl; name; erlang; erlang public LICENSE
lppl; name; latex; latex project public LICENSE
lppl; short; lppl; lppl(?: VERSION1 [0-3][a-c]?)?
cern-ohl; name; cern; cern (?:open hardware LICENSE|ohl)
tapr-ohl; name; tapr; tapr open hardware LICENSE
"""

_PERMISSIVE = r"""
apache-2.0-llvm; name; llvm; apache LICENSE VERSION2 0 with llvm exceptions?
apache-2.0; name; apache; apache (?:software )?LICENSE VERSION2(?: 0)?
apache-1.1; name; apache; apache (?:software )?LICENSE VERSION1 1
apache-2.0; url; apache; apache org licenses license 2 0
apache-2.0; text; apache; licensed to the apache software foundation asf under one or more
apache-2.0; short; apache; apache VERSION2(?: 0)? LICENSE|UNDERapache VERSION2(?: 0)?
apache; name; apache; apache (?:software )?LICENSE
ecl-2.0; name; educational; educational community LICENSE
mit-0; name; mit attribution; mit no attribution
mit; text; hereby; permission is hereby granted free of charge to any person obtaining a copy
mit; text; substantial; this permission notice shall be included in all copies or substantial
mit; url; opensource; opensource org licenses? mit(?: license)?
x11; name; x11; (?:mit )?x11 LICENSE
mit; name; mit|expat license|licence|licensed|lizenz; (?:mit|expat) (?:style )?(?:LICENSE|licensed|lizenz)
mit; name; mit licence|licencia|license; licen(?:ce|cia|se) mit
mit; short; mit under; UNDERmit
isc; text; hereby; with or without fee is hereby granted provided that the above copyright notice
0bsd; text; hereby; for any purpose with or without fee is hereby granted the software is provided
isc; name; isc; isc LICENSE
0bsd; name; bsd|0bsd; bsd zero clause|zero clause bsd|0bsd
bsd-4-clause; text; advertising; all advertising materials mentioning features or use of this
bsd-3-clause; text; endorse; neither the names? of (?:\w+ ){1,20}?may be used to endorse or promote
bsd; text; redistribution; redistribution and use in source and binary forms
bsd-3-clause-clear; name; bsd; clear bsd LICENSE|bsd 3 clause clear
bsd-2-clause-patent; name; bsd; bsd (?:2 clause )?(?:plus )?patent LICENSE
bsd-4-clause; name; bsd; bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd
bsd-3-clause; name; bsd; bsd (?:3|three) clause|(?:(?:3|three) clause|new|modified|revised) bsd
bsd-2-clause; name; bsd; bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd
bsd-2-clause; name; freebsd; freebsd LICENSE
bsd; name; bsd; bsd (?:style |like )?licen[cs]ed?
edl-1.0; name; eclipse; eclipse distribution LICENSE
bsl-1.0; name; boost; boost software LICENSE(?: VERSION1 0)?
bsl-1.0; url; boost; boost org license 1 0
zlib; text; misrepresented; the origin of this software must not be misrepresented
zlib; name; zlib; zlib (?:libpng )?LICENSE
libpng; name; libpng|png; libpng LICENSE|png reference library LICENSE
artistic-2.0; name; artistic; artistic LICENSE VERSION2(?: 0)?
artistic-1.0; name; artistic; artistic LICENSE VERSION1(?: 0)?|perl artistic LICENSE
perl; text; perl; under the same terms as perl(?: 5)? itself
psf; name; python|psf; (?:python software foundation|psf) LICENSE
php; name; php; php LICENSE(?: VERSION3 01?)?
ruby; name; ruby; ruby (?:s )?LICENSE
postgresql; name; postgresql; postgresql LICENSE
openssl; name; openssl|ssleay; (?:openssl|ssleay) LICENSE
openssl; text; openssl; includes software developed by the openssl project
openldap; name; openldap; openldap public LICENSE
curl; name; curl; curl LICENSE
vim; name; vim; vim LICENSE
icu; name; icu; icu LICENSE
unicode; name; unicode; unicode (?:inc )?LICENSE(?: agreement| v3)?
w3c; name; w3c; w3c (?:software |document )(?:and document )?(?:notice and )?LICENSE
ncsa; name; ncsa; (?:university of illinois )?ncsa open source LICENSE
afl; name; academic; academic free LICENSE
ms-pl; name; microsoft; microsoft (?:public|permissive) LICENSE
upl; name; permissive; universal permissive LICENSE
zpl; name; zope; zope public LICENSE
ftl; name; freetype; freetype (?:project )?LICENSE
ijg; text; jpeg; based in part on the work of the independent jpeg group
hpnd; name; disclaimer; historical permission notice and disclaimer
blueoak; name; oak; blue oak model LICENSE
mulanpsl; name; mulan; mulan (?:permissive software LICENSE|psl)
nasa; name; nasa; nasa open source agreement
json; text; evil; the software shall be used for good not evil
beerware; name; beer|beerware; beer ?ware LICENSE
wtfpl; short; wtfpl; wtfpl
fsfap; text; royalty; are permitted in any medium without royalty provided the copyright notice
"""

_CONTENT_AND_DATA = r"""
ofl; name; font; (?:sil )?open font LICENSE(?: VERSION1 [01])?
ofl; url; sil; scripts sil org ofl
ubuntu-font; name; ubuntu; ubuntu font LICENSE
odbl; name; database; (?:open data commons )?open database LICENSE
odbl; short; odbl; (?:opendatacommons org licenses )?odbl(?: v?1 0)?
odc-by; name; commons; open data commons attribution LICENSE
odc-by; short; odc|opendatacommons; (?:odc|opendatacommons org licenses) by
pddl; name; dedication; public domain dedication (?:and )?LICENSE
dbcl; name; database; database contents LICENSE
cdla-permissive; name; permissive; (?:community data LICENSE agreement|cdla) permissive
cdla-sharing; name; sharing; (?:community data LICENSE agreement|cdla) sharing
ogl-canada; name; government canada; open government LICENSE canada
ogl-uk; name; government license|licence; open government LICENSE(?: VERSION[1-3] 0)?
opl-uk; name; parliament; open parliament LICENSE
etalab; name; ouverte; licence ouverte(?: open licence)?
dl-de; name; datenlizenz; datenlizenz deutschland
nlod; name; norwegian; norwegian LICENSE for open government data
free-art; name; art license|licence; free art LICENSE|licence art libre
open-publication; name; publication; open publication LICENSE
open-game; name; game|gaming license|licence; open gam(?:e|ing) LICENSE
openrail; name; openrail|rail; (?:creativeml |bigscience |bigcode )open ?rail(?: m)?|openrail
rail; name; responsible; responsible ai LICENSE
llama; name; llama; llama (?:[2-4] (?:[1-3] )?)?community LICENSE
unlicense; text; unencumbered; free and unencumbered software released into the public domain
unlicense; name; unlicense; the unlicense|unlicense org
sqlite-blessing; text; disclaims; the author disclaims copyright to this source code
us-government; text; government; (?:is a )?work of the (?:u s|united states) (?:federal )?government
not-public-domain; text; domain; (?:not|never) (?:yet )?in the public domain
public-domain; name; domain; public domain (?:mark|dedication)
public-domain; text; domain; (?:released|placed|dedicated|is|are) (?:in|into|to) the public domain
public-domain; text; restrictions; no known (?:copyright restrictions|restrictions on publication)
public-domain; hint; gemeinfrei|domaine|dominio; gemeinfrei|dans le domaine public|de dominio público
gutenberg; name; gutenberg; project gutenberg(?: tm)? LICENSE
"""

_RESTRICTIVE = r"""
busl-1.1; name; business license|licence; business source LICENSE(?: VERSION1 1)?
sspl; name; server license|licence; server side public LICENSE
sspl; short; sspl; sspl(?: v?1(?: 0)?)?
elastic; name; elastic; elastic LICENSE(?: VERSION2(?: 0)?)?
fsl; name; functional; functional source LICENSE
confluent; name; confluent; confluent community LICENSE
rsal; name; redis; redis source available LICENSE
commons-clause; name; commons; commons clause(?: LICENSE condition)?
polyform-nc; name; polyform; polyform NONCOMMERCIAL
polyform; name; polyform; polyform (?:shield|strict|perimeter|small business|free trial)
hippocratic; name; hippocratic; hippocratic LICENSE
eula; name; agreement; end user LICENSE agreement
eula; hint; eula; eula
proprietary; text; proprietary; proprietary and confidential|confidential and proprietary
proprietary; text; unauthorized|unauthorised; unauthori[sz]ed (?:copying|reproduction|distribution)
  (?:\w+ ){0,10}?is (?:strictly )?prohibited
no-ai-training; text; train|training; (?:may|must|shall) not be used (?:to train|for training)
  (?:\w+ ){0,3}?(?:ai|artificial intelligence|machine learning|language models?)
tdm-reserved; text; mining; (?:reserved|reserves) (?:\w+ ){0,8}?text and data mining
no-reproduction; text; reproduced; no part of this (?:\w+ ){1,3}?may be reproduced
no-redistribution; text; redistributed; may not be published broadcast rewritten or redistributed
permission-required; text; written; without (?:the )?(?:prior |express )+written (?:permission|consent)
non-commercial; text; only commercial|noncommercial; for (?:personal (?:and )?)?NONCOMMERCIAL
  (?:use|purposes) only
research-only; text; only research|academic; for (?:research|academic) (?:use|purposes) only
crown-copyright; hint; crown; crown copyright
some-rights-reserved; hint; reserved; some rights reserved
reserved; short; reserved; all rights reserved
reserved; short; vorbehalten; alle rechte vorbehalten
reserved; short; réservés; tous droits réservés
reserved; short; reservados; todos (?:los derechos|os direitos) reservados
reserved; short; riservati; tutti i diritti (?:sono )?riservati
reserved; short; voorbehouden; alle rechten voorbehouden
copyright; hint; copyright; copyright (?:c |© )?(?:19|20)[0-9][0-9]
"""

RULES = parse_rules(
    _IDENTIFIERS
    + _CREATIVE_COMMONS
    + _COPYLEFT
    + _PERMISSIVE
    + _CONTENT_AND_DATA
    + _RESTRICTIVE
)
