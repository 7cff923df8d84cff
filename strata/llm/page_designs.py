"""Labelled pages of many designs, made up to train the main text model.

The content is marked with the attribute ``main``; what is inside is content
too unless it is marked ``main=no``.
"""

from __future__ import annotations

from itertools import cycle

#: What surrounds or interrupts an article: its own tag, names that sites give it, and what stands in it.
AROUND = [
    ("nav", "menu nav navbar navigation breadcrumb breadcrumbs toc pagination pager", "<ul><li><a>Home</a></li><li><a>Sport</a></li></ul>"),
    ("header", "header masthead top topbar branding logo", "<p>News for the valley since 1950</p>"),
    ("footer", "footer bottom copyright legal imprint", "<p>&copy; The valley paper. All rights reserved.</p><a>Privacy</a>"),
    ("aside", "sidebar aside widget related recommended popular trending bio", "<h3>Related</h3><ul><li><a>How to prune roses</a></li></ul>"),
    ("div", "ad ads advert advertisement promo promotion sponsor sponsored banner offer", "Save on garden tools until Sunday"),
    ("div", "cookie cookies consent notice popup modal overlay alert newsletter subscribe paywall", "<p>We use cookies to improve your visit.</p>"),
    ("section", "comments comment replies reply respond discussion", "<div class=comment><p>I have tried this for years and it never worked for me.</p></div>"),
    ("form", "search login signup register survey form", "<p>Tell us where you live.</p>"),
    ("div", "share social follow", "<a>Share</a><a>Follow us</a>"),
]
#: Elements around the article itself.
HOLDERS = ["article", "main", "div class=content", "div id=content", "div class=post", "div class=entry", "section class=article", "div class=story", "div", "section"]
#: Articles of several lengths and elements; $ is where something may interrupt them.
ARTICLES = [
    "<h1>Bridge opens</h1><p>The new bridge over the river opened on Monday after three years of work.</p>$<p>It is free.</p>",
    "<h2>Bread</h2><ul><li>500 g flour</li><li>7 g yeast</li></ul>$<p>Mix all of it with water, and leave the dough to rise for an hour or two.</p>",
    "<p>We left early.</p>$<blockquote>The valley was still in fog when we set out.</blockquote><div><p>At noon we reached the top and could see the sea.</p></div>",
    "<h1>Results</h1><table><tr><td>Home</td><td>2</td></tr></table>$<p>The team won the match in the last minute.</p><pre>2 : 1</pre>",
    "Rain is expected in the north from Tuesday on, with strong winds at the coast.$<h3>South</h3>Dry and mild.",
]
#: Pages without anything around the text.
BARE = [
    "<body main>The library is closed on Friday.</body>", "<html main>Two roads meet here, and the older one leads to the mill by the river.</html>",
    "<body main>Yes.</body>", "<p main>The ferry leaves at nine.</p>", "<h1 main>Ferries</h1><p main>The first ferry leaves at nine, the last one at six.</p>",
    "<p main>Bring boots.</p><p main>The path is steep and often wet, even in summer.</p>", "<div main>One line of text in a block.</div>", "<ul main><li>Salt</li><li>Oil</li></ul>",
]


#: Pages with some text that lies between the blocks.
LOOSE = ["<body>Skip to content<nav><a>Home</a></nav><article main><p>The mill was built in 1820 and ground flour until 1950.</p></article></body>",
         "<body><div class=menu><a>Home</a></div>|<div class=content main><h1>Owls</h1><p>Owls hunt at night, by ear more than by eye.</p></div>&copy; me</body>"]
#: Pages for each name, as a name seen once says little.
TURNS = 4


def designed_pages() -> list[str]:
    """``TURNS`` pages for every name in ``AROUND``, with another part and in turn each article and holder; and the other pages."""
    articles, holders, pages = cycle(ARTICLES), cycle(HOLDERS), TURNS * (BARE + LOOSE)
    others = cycle([(tag, name, text) for tag, names, text in AROUND for name in names.split()])
    for turn in range(TURNS):
        for own, names, text in AROUND:
            if turn % 2 and not text.startswith("<"):
                text = f"<p>{text}</p>"
            for i, name in enumerate(names.split()):
                tag = own if (i + turn) % 3 == 0 else "div"
                part = f'<{tag} class="{name}" main=no>{text}</{tag}>'
                tag, name, other = next(others)
                inside = own in ("div", "form", "aside") and (i + turn) % 4 == 1
                holder = next(holders)
                article = f"<{holder} main>{next(articles).replace('$', part if inside else '')}</{holder.split()[0]}>"
                pages.append(f"<body>{'' if inside else part}{article}<{tag} id={name}>{other}</{tag}></body>")
    return pages
