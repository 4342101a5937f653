"""Jobs that wire sources and operators together and write their results."""
