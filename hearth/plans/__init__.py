"""Complete jobs.  Each takes a session and the folder holding the feed
tables (``order_feed``, ``status_feed``, ``ping_feed``, ``menu_changes``,
``menu_items``, ``diners``) and returns a lazy DataFrame."""
