"""Pure DataFrame operators: loaders, key sets, views, the mart and reports."""
