"""Signature definitions for licence detection.

A pattern is a regular expression over lowercased words joined by single spaces, so "CC BY-NC 4.0"
becomes ``cc by nc 4 0``. ``_`` matches any single word. One word that occurs in every match is
marked as the ``<keyword>``; the pattern is evaluated only on texts that contain it.
"""

import enum
import re
from dataclasses import dataclass


class Priority(enum.IntEnum):
    """Strength of evidence. A detection suppresses overlapping detections of lower priority."""

    FAMILY = 0
    MENTION = 1
    NAME = 2
    ADDRESS = 3
    WORDING = 4
    TAG = 5


_CONFIDENCE = dict(zip(Priority, (0.5, 0.6, 0.8, 0.9, 0.95, 1.0)))
# Patterns of only ASCII words, alternations and quantifiers still match after Unicode lowercasing.
_SIMPLE_PATTERN = re.compile(r"(?:[a-z0-9 _()|?:{},\[\]]|\\d)*")


@dataclass(frozen=True)
class Signature:
    """A detection rule: a licence label, a pattern that identifies it, and a priority."""

    label: str
    pattern: str
    priority: Priority

    @property
    def keyword(self) -> str:
        """The word marked with angle brackets in the pattern."""
        match = re.search(r"<(\w+)>", self.pattern)
        if not match:
            raise ValueError(f"The pattern {self.pattern!r} marks no keyword.")
        return match[1]

    def as_row(self, rule_id: int) -> dict:
        """Convert the signature to a rule row for evaluation in Spark.

        ``regex`` runs over words tagged with their ``#index``. ``screen`` is a prefilter over the
        untagged words, fully lowercased and space-padded, and matches wherever ``regex`` would.
        It is not wrapped in a group, so that Java can skip ahead to its literal prefix.
        """
        plain = re.sub(r"<(\w+)>", r"\1", self.pattern)
        prefilter = (
            f" {plain.replace('_', '[^ ]++')} "
            if _SIMPLE_PATTERN.fullmatch(plain)
            else ""
        )
        indexed_pattern = plain.replace(" ", r"#\d++ ")
        return {
            "rule": rule_id,
            "label": self.label,
            "keyword": self.keyword,
            "screen": prefilter,
            "regex": rf" (?:{indexed_pattern.replace('_', '[^ #]++')})#\d++",
            "priority": int(self.priority),
            "confidence": _CONFIDENCE[self.priority],
        }


def _parse_signatures(priority: Priority, table: str) -> list[Signature]:
    """Parse ``label pattern`` lines into signatures, expanding the uppercase macros."""
    macros = {
        "LICENSE": "licen[cs]e",
        "VERSION": "(?:(?:version|ver|v) |v)?",
        "GRANTED": "(?:licen[cs]ed|released|distributed|available|published|provided) under"
        "(?: the terms of)?(?: the| an?)?",
        "FSF": "as published by the free software foundation(?: either)?",
        "LATER": "or(?: at your option)?(?: any)? later",
        "NONCOMMERCIAL": "(?:noncommercial|non commercial)",
        "SHAREALIKE": "(?:sharealike|share alike)",
        "NODERIVS": "(?:noderivs|noderivatives|no derivatives|no derivative works)",
        "CLAUSES": "_(?: _){15,110}?",
        "SPDX": "<spdx> license identifier",
    }
    expanded = re.sub("[A-Z]+", lambda match: macros[match[0]], table)
    lines = filter(None, map(str.strip, expanded.splitlines()))
    return [Signature(*line.split(maxsplit=1), priority) for line in lines]


_FAMILIES = r"""
    mit                  <mit> license
    apache               <apache> license
    gpl                  general public <license>
"""

_MENTIONS = r"""
    gpl                  gnu <gpl>
    gpl                  general public <licence>
    lgpl                 (?:gnu )?<lgpl>
    lgpl                 (?:gnu )?<lesser> general public LICENSE
    lgpl                 <gnu> library general public LICENSE
    agpl                 (?:gnu )?<agpl>
    agpl                 (?:gnu )?<affero> general public LICENSE
    gfdl                 <gnu> free documentation LICENSE
    gfdl                 <gfdl>
    apache               <apache> (?:software LICENSE|licence)
    mit                  <mit> (?:licence|licensed|style LICENSE)
    bsd                  <bsd>(?: style)? LICENSE
    mpl                  <mozilla> public LICENSE
    epl                  <eclipse> public LICENSE
    eupl                 <european> union public LICENSE
    cddl                 common <development> and distribution LICENSE
    artistic             <artistic> LICENSE (?:and|or) the (?:gnu|gpl)
    lppl                 <latex> project public LICENSE
    ofl                  open <font> LICENSE
    cecill               <cecill>
    cc                   creative <commons> LICENSE
    public-domain        (?:dedicated|released|placed) (?:in|into|to) the public <domain>
    public-domain        this (?:work|file|code|text) is in the public <domain>
    public-domain        dieses werk ist <gemeinfrei>
    proprietary          all rights <reserved>
    proprietary          alle rechte <vorbehalten>
    proprietary          tous <droits> r[eéÉ]serv[eéÉ]s
    proprietary          todos los derechos <reservados>
    proprietary          tutti i diritti <riservati>
    proprietary          todos os <direitos> reservados
    proprietary          <proprietary> and confidential
    proprietary          end user LICENSE <agreement>
    non-commercial       for (?:personal (?:and |or )?)?NONCOMMERCIAL (?:use|purposes) <only>
"""

_NAMES = r"""
    mit                  GRANTED <mit>(?: LICENSE)?
    mit                  <expat> LICENSE
    mit                  unter der mit <lizenz>
    mit                  sous (?:la )?<licence> mit
    mit                  bajo (?:la )?<licencia> mit
    mit-0                mit no <attribution>(?: LICENSE)?
    x11                  (?:mit )?<x11> LICENSE
    apache-1.0           <apache>(?: software)? LICENSE VERSION1 0
    apache-1.1           <apache>(?: software)? LICENSE VERSION1 1
    apache-2.0           <apache>(?: software)? LICENSE VERSION2(?: 0)?
    apache-2.0           <apache> VERSION2(?: 0)? LICENSE
    apache-2.0           GRANTED <apache> VERSION2(?: 0)?
    gpl-1.0              (?:gnu )?<general> public LICENSE (?:FSF )?VERSION1(?: 0)?
    gpl-2.0              (?:gnu )?<general> public LICENSE (?:FSF )?VERSION2(?: 0)?
    gpl-3.0              (?:gnu )?<general> public LICENSE (?:FSF )?VERSION3(?: 0)?
    gpl-2.0-or-later     <gnu> general public LICENSE (?:FSF )?VERSION2(?: _){0,3} LATER
    gpl-3.0-or-later     <gnu> general public LICENSE (?:FSF )?VERSION3(?: _){0,3} LATER
    gpl-2.0              version 2 of the <gnu> general public LICENSE
    gpl-3.0              version 3 of the <gnu> general public LICENSE
    gpl-2.0              <gpl> VERSION2(?: 0)?
    gpl-3.0              <gpl> VERSION3(?: 0)?
    gpl-2.0-or-later     <gpl> VERSION2(?: 0)? LATER
    gpl-3.0-or-later     <gpl> VERSION3(?: 0)? LATER
    gpl-2.0              <gplv2>
    gpl-3.0              <gplv3>
    gpl-2.0-or-later     <gplv2> LATER
    gpl-3.0-or-later     <gplv3> LATER
    lgpl-2.0             (?:gnu )?<library> general public LICENSE (?:FSF )?VERSION2(?: 0)?
    lgpl-2.1             (?:gnu )?<lesser> general public LICENSE (?:FSF )?VERSION2(?: 1)?
    lgpl-3.0             (?:gnu )?<lesser> general public LICENSE (?:FSF )?VERSION3(?: 0)?
    lgpl-2.1-or-later    gnu <lesser> general public LICENSE (?:FSF )?VERSION2(?: _){0,4} LATER
    lgpl-3.0-or-later    gnu <lesser> general public LICENSE (?:FSF )?VERSION3(?: _){0,3} LATER
    lgpl-2.1             <lgpl> VERSION2 1
    lgpl-3.0             <lgpl> VERSION3(?: 0)?
    lgpl-2.1             <lgplv2> 1
    lgpl-3.0             <lgplv3>
    agpl-1.0             <affero> general public LICENSE VERSION1(?: 0)?
    agpl-3.0             (?:gnu )?<affero> general public LICENSE (?:FSF )?VERSION3(?: 0)?
    agpl-3.0-or-later    gnu <affero> general public LICENSE (?:FSF )?VERSION3(?: _){0,3} LATER
    agpl-3.0             <agpl> VERSION3(?: 0)?
    agpl-3.0             <agplv3>
    gfdl-1.1             <gnu> free documentation LICENSE VERSION1 1
    gfdl-1.2             <gnu> free documentation LICENSE VERSION1 2
    gfdl-1.3             <gnu> free documentation LICENSE VERSION1 3
    0bsd                 (?:zero|0) clause <bsd>
    0bsd                 <bsd> (?:zero|0) clause
    bsd-2-clause         <bsd> (?:2|two) clause
    bsd-2-clause         (?:(?:2|two) clause|simplified) <bsd>
    bsd-2-clause         <freebsd> LICENSE
    bsd-2-clause-patent  <bsd> 2 clause (?:plus )?patent
    bsd-3-clause         <bsd> (?:3|three) clause
    bsd-3-clause         (?:3|three) clause <bsd>
    bsd-3-clause         (?:new|modified|revised) <bsd> LICENSE
    bsd-3-clause-clear   clear <bsd> LICENSE
    bsd-4-clause         <bsd> (?:4|four) clause
    bsd-4-clause         (?:original|old|(?:4|four) clause) <bsd> LICENSE
    isc                  <isc> LICENSE
    mpl-1.0              <mozilla> public LICENSE VERSION1 0
    mpl-1.1              <mozilla> public LICENSE VERSION1 1
    mpl-2.0              <mozilla> public LICENSE VERSION2(?: 0)?
    mpl-2.0              <mpl> VERSION2 0
    epl-1.0              <eclipse> public LICENSE VERSION1 0
    epl-2.0              <eclipse> public LICENSE VERSION2 0
    edl-1.0              <eclipse> distribution LICENSE
    cpl-1.0              <common> public LICENSE(?: VERSION1 0)?
    cddl-1.0             <cddl> VERSION1 0
    cddl-1.1             <cddl> VERSION1 1
    eupl-1.1             <eupl> VERSION1 1
    eupl-1.2             <eupl> VERSION1 2
    cecill-2.1           <cecill>(?: LICENSE)? VERSION2 1
    cecill-b             <cecill> b
    cecill-c             <cecill> c
    artistic-1.0         <artistic> LICENSE VERSION1 0
    artistic-2.0         <artistic> LICENSE VERSION2 0
    afl-3.0              <academic> free LICENSE(?: afl)? VERSION3 0
    osl-3.0              open <software> LICENSE(?: osl)? VERSION3 0
    ecl-2.0              <educational> community LICENSE VERSION2 0
    bsl-1.0              <boost> software LICENSE
    zlib                 <zlib>(?: libpng)? LICENSE
    libpng               <libpng> LICENSE
    openssl              <openssl> LICENSE
    postgresql           <postgresql> LICENSE
    psf-2.0              <python> software foundation LICENSE
    php-3.01             <php> LICENSE VERSION3 01
    ruby                 <ruby>(?: s)? LICENSE
    vim                  <vim> LICENSE
    zpl-2.1              <zope> public LICENSE
    ncsa                 (?:illinois )?<ncsa> open source LICENSE
    upl-1.0              universal <permissive> LICENSE
    ms-pl                <microsoft> public LICENSE
    ms-rl                microsoft <reciprocal> LICENSE
    apsl-2.0             <apple> public source LICENSE
    ipl-1.0              <ibm> public LICENSE
    npl-1.1              <netscape> public LICENSE
    cpal-1.0             common public <attribution> LICENSE
    mulanpsl-2.0         <mulan> (?:permissive software LICENSE|psl) VERSION2
    blueoak-1.0.0        blue <oak> model LICENSE
    lppl-1.3c            <latex> project public LICENSE(?: either)? VERSION1 3c?
    ofl-1.1              open <font> LICENSE VERSION1 1
    unicode-3.0          <unicode> LICENSE VERSION3
    w3c                  <w3c> software (?:notice )?and (?:document )?(?:notice and )?LICENSE
    unlicense            the <unlicense>
    wtfpl                <wtfpl>
    beerware             <beer> ware LICENSE
    sspl-1.0             <server> side public LICENSE
    busl-1.1             <business> source LICENSE
    elastic-2.0          <elastic> LICENSE VERSION2(?: 0)?
    polyform-nc-1.0.0    <polyform> NONCOMMERCIAL
    commons-clause       <commons> clause
    hippocratic          <hippocratic> LICENSE
    openrail             <openrail>(?: m)?
    odbl-1.0             open <database> LICENSE
    odbl-1.0             <odbl>
    odc-by-1.0           open data <commons> attribution LICENSE
    pddl-1.0             public domain <dedication> and LICENSE
    cdla-permissive      community data LICENSE agreement <permissive>
    cdla-sharing-1.0     community data LICENSE <agreement> sharing
    ogl-uk               open <government> LICENSE
    etalab-2.0           licence <ouverte>
    dl-de-by-2.0         <datenlizenz> deutschland namensnennung
    cc0-1.0              <cc0>(?: 1 0)?
    cc0-1.0              creative <commons> zero
    cc-by                <cc> by (?:LICENSE|[12] [05])
    cc-by-3.0            <cc> by 3 0
    cc-by-4.0            <cc> by 4 0
    cc-by-sa             <cc> by sa
    cc-by-sa-3.0         <cc> by sa 3 0
    cc-by-sa-4.0         <cc> by sa 4 0
    cc-by-nd             <cc> by nd
    cc-by-nd-4.0         <cc> by nd 4 0
    cc-by-nc             <cc> by nc
    cc-by-nc-3.0         <cc> by nc 3 0
    cc-by-nc-4.0         <cc> by nc 4 0
    cc-by-nc-sa          <cc> by nc sa
    cc-by-nc-sa-3.0      <cc> by nc sa 3 0
    cc-by-nc-sa-4.0      <cc> by nc sa 4 0
    cc-by-nc-nd          <cc> by nc nd
    cc-by-nc-nd-3.0      <cc> by nc nd 3 0
    cc-by-nc-nd-4.0      <cc> by nc nd 4 0
    cc-by                creative <commons> attribution
    cc-by-3.0            creative <commons> attribution 3 0
    cc-by-4.0            creative <commons> attribution 4 0
    cc-by-sa             creative <commons> attribution SHAREALIKE
    cc-by-sa-3.0         creative <commons> attribution SHAREALIKE(?: LICENSE)? 3 0
    cc-by-sa-4.0         creative <commons> attribution SHAREALIKE(?: LICENSE)? 4 0
    cc-by-nd             creative <commons> attribution NODERIVS
    cc-by-nc             creative <commons> attribution NONCOMMERCIAL
    cc-by-nc-4.0         creative <commons> attribution NONCOMMERCIAL 4 0
    cc-by-nc-sa          creative <commons> attribution NONCOMMERCIAL SHAREALIKE
    cc-by-nc-nd          creative <commons> attribution NONCOMMERCIAL NODERIVS
    cc-by                creative commons <namensnennung>
    cc-by-sa             creative commons <namensnennung> weitergabe unter gleichen bedingungen
    cc-by                creative <commons> (?:reconocimiento|atribuci[oóÓ]n)
    cc-by-nc             creative <commons> attribution pas d utilisation commerciale
"""

_URLS = r"""
    apache-2.0           <apache> org licenses license 2 0
    gpl-2.0              <gnu> org licenses (?:old licenses )?gpl 2 0
    gpl-3.0              <gnu> org licenses gpl 3 0
    lgpl-2.1             <gnu> org licenses (?:old licenses )?lgpl 2 1
    lgpl-3.0             <gnu> org licenses lgpl 3 0
    agpl-3.0             <gnu> org licenses agpl(?: 3 0)?
    gfdl-1.3             <gnu> org licenses fdl 1 3
    mit                  <opensource> org licenses? mit(?: license)?
    bsd-2-clause         <opensource> org licenses? bsd 2 clause
    bsd-3-clause         <opensource> org licenses? bsd 3 clause
    isc                  <opensource> org licenses? isc
    mpl-2.0              <mozilla> org (?:en us )?mpl 2 0
    epl-1.0              <eclipse> org legal epl v10
    epl-2.0              <eclipse> org legal epl (?:2 0|v20)
    bsl-1.0              <boost> org license 1 0 txt
    unlicense            <unlicense> org
    ofl-1.1              scripts <sil> org ofl
    odbl-1.0             <opendatacommons> org licenses odbl
    cc0-1.0              <creativecommons> org publicdomain zero
    public-domain        <creativecommons> org publicdomain mark
    cc-by                <creativecommons> org licenses by \d \d
    cc-by-sa             <creativecommons> org licenses by sa \d \d
    cc-by-nd             <creativecommons> org licenses by nd \d \d
    cc-by-nc             <creativecommons> org licenses by nc \d \d
    cc-by-nc-sa          <creativecommons> org licenses by nc sa \d \d
    cc-by-nc-nd          <creativecommons> org licenses by nc nd \d \d
"""

# Excerpts from the licence texts.
_WORDINGS = r"""
    mit                  <hereby> granted free of charge to any person obtaining a copy of this
    bsl-1.0              <hereby> granted free of charge to any person or organization obtaining
    ofl-1.1              free of charge to any person obtaining a copy of the <font> software
    isc                  with or without fee is <hereby> granted provided that the above copyright
    0bsd                 with or without fee is <hereby> granted the software is provided as is
    bsd                  <redistribution> and use in source and binary forms with or without
    bsd-4-clause         <redistribution> and use CLAUSES advertising CLAUSES neither the name of
    bsd-3-clause         <redistribution> and use in source and CLAUSES neither the name of
    apache-2.0           terms and conditions for use <reproduction> and distribution
    mpl-2.0              this source code form is subject to the terms of the <mozilla> public
    epl                  the <accompanying> program is provided under the terms of this eclipse
    gpl-2.0              <gnu> general public license version 2 june 1991
    gpl-3.0              <gnu> general public license version 3 29 june 2007
    gpl-3.0              general public license is a free <copyleft> license for software
    agpl-3.0             affero general public license is a free <copyleft> license for software
    lgpl-2.1             <lesser> general public license version 2 1 february 1999
    zlib                 the origin of this software must not be <misrepresented>
    unlicense            free and <unencumbered> software released into the public domain
    json                 the software shall be used for good not <evil>
    beerware             you can buy me a <beer> in return
    artistic-1.0-perl    under the same terms as <perl> itself
    fsfap                are permitted in any medium without <royalty> provided the copyright
    cc0-1.0              has <waived> all copyright and related or neighbou?ring rights
    blessing             in place of a legal notice here is a <blessing>
    proprietary          no part of this (?:publication|book|work|document) may be <reproduced>
    proprietary          unauthori[sz]ed (?:copying|reproduction)(?: _){0,8}? strictly <prohibited>
"""

_TAGS = r"""
    mit                  SPDX mit
    mit-0                SPDX mit 0
    apache-2.0           SPDX apache 2 0
    gpl-2.0              SPDX gpl 2 0
    gpl-2.0-or-later     SPDX gpl 2 0 or later
    gpl-3.0              SPDX gpl 3 0
    gpl-3.0-or-later     SPDX gpl 3 0 or later
    lgpl-2.1             SPDX lgpl 2 1
    lgpl-2.1-or-later    SPDX lgpl 2 1 or later
    lgpl-3.0             SPDX lgpl 3 0
    lgpl-3.0-or-later    SPDX lgpl 3 0 or later
    agpl-3.0             SPDX agpl 3 0
    agpl-3.0-or-later    SPDX agpl 3 0 or later
    0bsd                 SPDX 0bsd
    bsd-2-clause         SPDX bsd 2 clause
    bsd-3-clause         SPDX bsd 3 clause
    isc                  SPDX isc
    mpl-2.0              SPDX mpl 2 0
    epl-2.0              SPDX epl 2 0
    bsl-1.0              SPDX bsl 1 0
    zlib                 SPDX zlib
    unlicense            SPDX unlicense
    cc0-1.0              SPDX cc0 1 0
"""

SIGNATURES = (
    *_parse_signatures(Priority.TAG, _TAGS),
    *_parse_signatures(Priority.WORDING, _WORDINGS),
    *_parse_signatures(Priority.ADDRESS, _URLS),
    *_parse_signatures(Priority.NAME, _NAMES),
    *_parse_signatures(Priority.MENTION, _MENTIONS),
    *_parse_signatures(Priority.FAMILY, _FAMILIES),
)
