"""Web pages with their main text labelled, to learn page weights from.

The pages are made up: common layouts with filler text. What lies inside ``<main-text>`` is the
main text, and that tag is no part of the page.
"""

_LONG = "When the river rose in spring the two villages built a narrow bridge from old barges, and for a while it carried everyone who dared to cross. "
_SHORT = "Nobody remembers who first painted the railing green. "

PAGES = (
    f"""<html><head><title>Bridge</title></head><body><header class="site-header"><div class="logo">The Valley Post</div>
    <form class="search" action="/s"><label>Search the site</label><input><button>Go now</button></form></header>
    <nav class="main-nav menu"><ul><li><a href="/">Home page</a></li><li><a href="/n">News today</a></li><li><a href="/s">Sports desk</a></li></ul></nav>
    <div class="cookie-notice banner"><p>We use cookies to make this site work better for you.</p><button>Accept all</button></div>
    <article><main-text><header><h1>A bridge of barges</h1></header><p>{_LONG}{_SHORT}</p><p>{_LONG}</p></main-text>
    <aside class="related"><h2>Read more</h2><ul><li><a>Older bridges of the valley</a></li><li><a>How barges float at all</a></li></ul></aside>
    <main-text><p>{_SHORT}</p></main-text>
    <footer class="share social"><a>Share this</a> <a>Send by mail</a> <a>Print it</a></footer></article>
    <section id="comments" class="comments"><h3>Two comments so far</h3><div class="comment"><p>My uncle crossed it once with a cow and never again.</p></div></section>
    <footer class="site-footer"><p>Copyright The Valley Post. All rights reserved. Imprint and privacy.</p></footer></body></html>""",
    f"""<body><div id="wrapper"><div id="header"><a href="/">Green railings online</a><p>Daily notes from the river bank</p></div>
    <div id="menu"><a>Start</a> <a>Archive</a> <a>About us</a> <a>Contact</a></div>
    <div id="content" class="content"><main-text><h1>Green</h1><p>{_LONG}<br>{_SHORT}</p><ul><li>{_SHORT}</li><li>{_SHORT}</li></ul><p>{_LONG}</p></main-text></div>
    <div id="sidebar" class="sidebar widget-area"><div class="widget"><h3>Latest entries</h3><ul><li><a>A walk by the mill</a></li><li><a>Rain again this week</a></li></ul></div>
    <div class="widget newsletter"><p>Subscribe to our letter and never miss a word.</p></div></div>
    <div id="footer">Powered by patience. Terms of use. Contact the webmaster.</div></div></body>""",
    f"""<body class="single has-sidebar"><nav class="navbar"><a>Menu</a> <a>Login</a></nav><div class="ad advert">Buy two boats and get one oar free, today only at the harbour shop.</div>
    <main><div class="breadcrumb breadcrumbs"><a>Home</a> / <a>Stories</a> / <a>Rivers</a></div>
    <main-text><h1>On crossing</h1><p>{_LONG}</p><h2>Later years</h2><p>{_LONG}{_SHORT}</p><blockquote><p>{_SHORT}</p></blockquote></main-text>
    <div class="ads sponsored promo"><p>Sponsored: the best ropes for the best knots, delivered to your door by noon.</p></div>
    <main-text><p>{_LONG}</p><table><tr><td>Barges</td><td>Twelve in all</td></tr></table></main-text>
    <div class="tags meta"><a>river</a> <a>bridge</a> <a>barge</a></div><div class="pagination pager"><a>Previous page</a> <a>Next page</a></div></main>
    <div id="disqus" class="comment-list responses"><p>First to reply, and I disagree with every word of this.</p><p>So do I, but politely.</p></div>
    <footer>&copy; Crossing weekly. Follow us everywhere.</footer></body>""",
    f"""<body><div class="page container"><div class="topbar alert notice">This site will be closed for repairs on Sunday morning.</div>
    <div class="post entry"><main-text><h2 class="title">Repairs</h2><div class="post-body entry-content text"><p>{_LONG}</p><div>{_LONG}</div><pre>{_SHORT}</pre></div></main-text>
    <div class="sharedaddy sharing"><p>Share this with friends and foes alike</p></div></div>
    <div class="reviews replies" id="respond"><p>Leave a reply below and mind your manners please.</p><form><textarea>Your text here</textarea><button>Send reply</button></form></div>
    <div class="recommended more-stories teaser"><h4>You may also like</h4><p>The mill that would not turn, a story in nine parts.</p></div>
    <div class="disclaimer legal copyright"><p>No part of this page may be used as a boat.</p></div></div></body>""",
    f"""<body><header><h1>River weekly</h1><p>All that floats, every Thursday</p></header><aside class="skyscraper advertisement"><p>Cheap anchors! Heavy anchors! Anchors for every taste and purse.</p></aside>
    <article class="story article"><main-text><h1>Ferrymen</h1><p class="lead intro">{_SHORT}</p><section><h2>Before</h2><p>{_LONG}</p></section><section><h2>After</h2><p>{_LONG}</p></section>
    <figure><figcaption>{_SHORT}</figcaption></figure></main-text><form class="signup subscribe"><p>Get the weekly letter. Enter your address below.</p></form>
    <section class="comments reader-comments"><article class="comment"><p>As a ferryman I object to most of this, and to the picture.</p></article></section></article>
    <section class="gdpr consent modal popup overlay"><p>We and our partners value your privacy. Manage your choices.</p></section>
    <p>Page served by a small computer under the stairs.</p><footer><nav><a>Imprint</a> <a>Privacy</a></nav></footer></body>""",
    f"""<body><table><tr><td class="navigation"><a>Index</a><br><a>Maps</a><br><a>Links</a></td><td><main-text><p>{_LONG}<p>{_LONG}<p>{_SHORT}</main-text></td></tr></table><p><a>Back to index</a> | <a>Up</a></p></body>""",
    f"""<body><p><a>One</a> <a>Two</a> <a>Three</a></p><div><main-text><h3>{_SHORT}</h3><p>{_LONG}</p><h4>{_SHORT}</h4><ol><li>{_LONG}</li></ol><dl><dt>{_SHORT}</dt><dd>{_LONG}</dd></dl></main-text></div><p><a>Four</a> <a>Five</a></p></body>""",
)
