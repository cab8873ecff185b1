"""Reports over staged lines and posted ledgers."""
