{{relative_strength}}
