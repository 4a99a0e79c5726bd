"""Sources: the page-view topic, the file archives and the synthetic traffic."""
