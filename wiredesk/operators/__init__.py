"""DataFrame transformations that write no output and are composed by `wiredesk.plans`."""
