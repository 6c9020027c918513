"""Jobs: each public function builds one report or layer as a lazy DataFrame plan."""
