"""Tables updated incrementally as data arrives. Phones can upload weeks late, so late data is never dropped."""
