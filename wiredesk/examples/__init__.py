"""Example user extensions: a feed type, a subscriber type and XSLT stylesheets."""
