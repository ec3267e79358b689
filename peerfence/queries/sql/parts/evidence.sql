${statements}, ${facts}, ${tokens}, ${profiles}
