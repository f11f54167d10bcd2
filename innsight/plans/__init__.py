"""Jobs: the popular-hotels batch job, the streaming stay reports and table-folder queries."""
